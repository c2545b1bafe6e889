SELECT m.master_id AS material_id, m.entry_name AS name, u.entry_name AS unit_name,
       u.abbreviation AS unit_abbreviation, m.min_stock::DECIMAL(18, 2) AS min_stock, m.active
FROM master_entry m LEFT JOIN master_entry u ON u.entity = 'unit' AND u.master_id = m.unit_id
WHERE m.entity = 'material'
