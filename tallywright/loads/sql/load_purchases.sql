WITH used_ids AS (
    SELECT coalesce(max(purchase_id), 0) AS id FROM material_purchase
    UNION ALL SELECT coalesce(max(ref_id), 0) FROM material_movement WHERE ref_table = 'purchase'
)
SELECT p.entry_id, (SELECT max(id) FROM used_ids) + row_number() OVER (ORDER BY p.entry_id) AS ref_id,
       p.entry_date AS movement_date, p.supplier_id, p.material_id, 'in' AS movement_type, p.quantity,
       p.unit_price, round(p.quantity::DECIMAL(20, 2) * p.unit_price, 2)::DECIMAL(18, 2) AS total_value,
       (m.stock + sum(p.quantity) OVER (PARTITION BY p.material_id ORDER BY p.entry_id))::DECIMAL(18, 2)
           AS stock_after
FROM valid_purchases p JOIN materials m ON m.material_id = p.material_id
