SELECT m.movement_id, strftime(m.movement_date, '%Y%m%d')::INT AS date_key, m.material_id, p.supplier_id,
       m.movement_type, m.quantity::DECIMAL(18, 2) AS quantity, m.unit_price::DECIMAL(18, 2) AS unit_price,
       m.total_value::DECIMAL(18, 2) AS total_value, m.ref_id, m.ref_table, m.notes
FROM material_movement m
LEFT JOIN material_purchase p ON p.purchase_id = if(m.ref_table = 'purchase', m.ref_id, NULL)
