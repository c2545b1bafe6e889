SELECT 'stg_sale_lines' AS view_name, count(*) AS row_count, count(*) - count(subtotal) AS filled_rows,
       sum(coalesce(subtotal, quantity * unit_price))::DECIMAL(18, 2) AS amount
FROM sale_detail
UNION ALL
SELECT 'stg_purchases', count(*), count(*) - count(total),
       sum(coalesce(total, round(quantity::DECIMAL(20, 2) * unit_price, 2)))::DECIMAL(18, 2)
FROM material_purchase
UNION ALL
SELECT 'stg_batches', count(*), count(*) FILTER (total_cost IS NULL OR unit_cost IS NULL),
       sum(coalesce(total_cost, material_cost + labour_cost))::DECIMAL(18, 2)
FROM production_batch
UNION ALL
SELECT 'stg_expenses', count(*), count(*) FILTER (expense_year IS NULL OR expense_month IS NULL), NULL
FROM expense
UNION ALL SELECT 'stg_sales', count(*), 0, NULL FROM sale_header
UNION ALL SELECT 'stg_customers', count(*), 0, NULL FROM customers
UNION ALL SELECT 'stg_products', count(*), 0, NULL FROM product
UNION ALL SELECT 'stg_movements', count(*), 0, NULL FROM material_movement
UNION ALL SELECT 'stg_production_orders', count(*), 0, NULL FROM production_order
UNION ALL SELECT 'stg_materials', count(*), 0, NULL FROM master_entry WHERE entity = 'material'
UNION ALL SELECT 'stg_suppliers', count(*), 0, NULL FROM master_entry WHERE entity = 'supplier'
UNION ALL SELECT 'stg_users', count(*), 0, NULL FROM master_entry WHERE entity = 'user'
