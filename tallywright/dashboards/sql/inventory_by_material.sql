SELECT m.master_id AS material_id, m.entry_name AS name, u.entry_name AS unit_name,
       (sum(quantity) FILTER (movement_type = 'in'))::DECIMAL(18, 2) AS material_in,
       (sum(quantity) FILTER (movement_type = 'out'))::DECIMAL(18, 2) AS material_out,
       (sum(total_value) FILTER (movement_type = 'in'))::DECIMAL(18, 2) AS purchase_value
FROM material_movement v
LEFT JOIN master_entry m ON m.entity = 'material' AND m.master_id = v.material_id
LEFT JOIN master_entry u ON u.entity = 'unit' AND u.master_id = m.unit_id
WHERE movement_type IN ('in', 'out')
GROUP BY ALL
