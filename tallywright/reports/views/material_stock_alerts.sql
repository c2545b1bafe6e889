WITH flows AS (
    SELECT material_id, sum(IF(movement_type = 'in', quantity, -quantity)) AS net
    FROM {layer}.material_movement WHERE movement_type IN ('in', 'out') GROUP BY material_id
),
stocked AS (
    SELECT m.master_id AS material_id, m.entry_name AS name,
           CAST(zeroifnull(m.stock) + zeroifnull(f.net) AS DECIMAL(18, 2)) AS stock,
           CAST(zeroifnull(m.min_stock) AS DECIMAL(18, 2)) AS min_stock,
           u.abbreviation AS unit, s.entry_name AS preferred_supplier
    FROM {layer}.master_entry m
    JOIN {layer}.master_entry u ON u.entity = 'unit' AND u.master_id = m.unit_id
    LEFT JOIN {layer}.master_entry s ON s.entity = 'supplier' AND s.master_id = m.preferred_supplier_id
    LEFT JOIN flows f ON f.material_id = m.master_id
    WHERE m.entity = 'material' AND m.active
)
SELECT *, CASE WHEN stock = 0 THEN 'OUT' WHEN stock <= min_stock THEN 'LOW' ELSE 'OK' END AS alert FROM stocked
