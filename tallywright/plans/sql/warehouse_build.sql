SELECT 'fact_sales' AS table_name, count(*) AS row_count, sum(revenue)::DECIMAL(18, 2) AS amount FROM sales
UNION ALL SELECT 'fact_production', count(*), sum(total_cost)::DECIMAL(18, 2) FROM batches
UNION ALL SELECT 'fact_inventory', count(*), sum(total_value)::DECIMAL(18, 2) FROM material_movement
UNION ALL SELECT 'fact_expenses', count(*), sum(amount)::DECIMAL(18, 2) FROM expense
UNION ALL SELECT 'dim_date', count(*), NULL FROM calendar
UNION ALL SELECT 'dim_customer', count(*), NULL FROM customers
UNION ALL SELECT 'dim_product', count(*), NULL FROM product
UNION ALL
SELECT 'dim_' || entity, count(master_id), NULL
FROM unnest(['material', 'supplier', 'user', 'expense_category', 'destination', 'sale_type']) AS names (entity)
LEFT JOIN master_entry USING (entity)
GROUP BY entity
