WITH ids (model, id) AS (
    SELECT 'stg_sales', sale_id FROM sale_header
    UNION ALL SELECT 'stg_sale_lines', line_id FROM sale_detail
    UNION ALL SELECT 'stg_customers', customer_id FROM customer_feed
    UNION ALL SELECT 'stg_products', product_id FROM product
    UNION ALL SELECT 'stg_' || entity || 's', master_id FROM master_entry
    UNION ALL SELECT 'stg_purchases', purchase_id FROM material_purchase
    UNION ALL SELECT 'stg_movements', movement_id FROM material_movement
    UNION ALL SELECT 'stg_production_orders', order_id FROM production_order
    UNION ALL SELECT 'stg_batches', batch_id FROM production_batch
    UNION ALL SELECT 'stg_expenses', expense_id FROM expense
),
counted AS (
    FROM unnest([
        'stg_sales', 'stg_sale_lines', 'stg_customers', 'stg_products', 'stg_materials', 'stg_suppliers',
        'stg_users', 'stg_purchases', 'stg_movements', 'stg_production_orders', 'stg_batches', 'stg_expenses'
    ]) AS names (model)
    LEFT JOIN (SELECT model, id, count(*) AS n FROM ids GROUP BY ALL) USING (model)
)
SELECT model, 'id' AS column_name, 'unique' AS test_name, count(id) FILTER (n > 1) AS failures
FROM counted GROUP BY model
UNION ALL
SELECT model, 'id', 'not_null', coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT FROM counted GROUP BY model
UNION ALL SELECT 'stg_sale_lines', 'sale_id', 'not_null', count(*) - count(sale_id) FROM sale_detail
UNION ALL SELECT 'stg_sale_lines', 'product_id', 'not_null', count(*) - count(product_id) FROM sale_detail
UNION ALL
SELECT 'stg_movements', 'movement_type', 'accepted_values', count(DISTINCT movement_type)
FROM material_movement WHERE movement_type NOT IN ('in', 'out', 'adjustment')
