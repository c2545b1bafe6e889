SELECT m.material_id, m.entry_name AS name, m.stock, coalesce(m.min_stock, 0)::DECIMAL(18, 2) AS min_stock,
       u.abbreviation AS unit, s.entry_name AS preferred_supplier,
       CASE WHEN m.stock = 0 THEN 'OUT' WHEN m.stock <= coalesce(m.min_stock, 0) THEN 'LOW' ELSE 'OK' END AS alert
FROM materials m
JOIN master_entry u ON u.entity = 'unit' AND u.master_id = m.unit_id
LEFT JOIN master_entry s ON s.entity = 'supplier' AND s.master_id = m.preferred_supplier_id
WHERE m.active
