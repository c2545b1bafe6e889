WITH cells (model, column_name, value) AS (
    SELECT 'dim_date', unnest(['id', 'date']), date::VARCHAR FROM calendar
    UNION ALL SELECT 'dim_customer', 'id', customer_id FROM customers
    UNION ALL SELECT 'dim_product', 'id', product_id FROM product
    UNION ALL SELECT 'dim_' || entity, unnest(['id', 'expense_kind']), unnest([master_id::VARCHAR, expense_kind])
    FROM master_entry
    UNION ALL
    SELECT 'fact_sales', unnest(['date_key', 'id', 'customer_id', 'product_id', 'sale_type_id']),
           unnest([sale_date::VARCHAR] || [line_id, customer_id, product_id, sale_type_id]::VARCHAR[])
    FROM sales
    UNION ALL
    SELECT 'fact_production', unnest(['date_key', 'id', 'product_id', 'destination_id']),
           unnest([batch_date::VARCHAR] || [batch_id, product_id, destination_id]::VARCHAR[])
    FROM production_batch
    UNION ALL
    SELECT 'fact_inventory', unnest(['date_key', 'movement_type', 'id', 'material_id']),
           unnest([movement_date::VARCHAR, movement_type] || [movement_id, material_id]::VARCHAR[])
    FROM material_movement
    UNION ALL
    SELECT 'fact_expenses', unnest(['date_key', 'amount', 'id', 'category_id']),
           unnest([expense_date::VARCHAR, amount::VARCHAR] || [expense_id, category_id]::VARCHAR[])
    FROM expense
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
keys (model, column_name) AS (
    SELECT unnest([
        'dim_date', 'dim_customer', 'dim_product', 'dim_material', 'dim_supplier', 'dim_user',
        'dim_expense_category', 'dim_destination', 'dim_sale_type', 'fact_sales', 'fact_production',
        'fact_inventory', 'fact_expenses'
    ]), 'id'
    UNION ALL SELECT 'dim_date', 'date'
),
links (model, column_name, parent) AS (
    VALUES ('fact_sales', 'date_key', 'dim_date'),
           ('fact_sales', 'customer_id', 'dim_customer'),
           ('fact_sales', 'product_id', 'dim_product'),
           ('fact_sales', 'sale_type_id', 'dim_sale_type'),
           ('fact_production', 'date_key', 'dim_date'),
           ('fact_production', 'product_id', 'dim_product'),
           ('fact_production', 'destination_id', 'dim_destination'),
           ('fact_inventory', 'date_key', 'dim_date'),
           ('fact_inventory', 'material_id', 'dim_material'),
           ('fact_expenses', 'date_key', 'dim_date'),
           ('fact_expenses', 'category_id', 'dim_expense_category')
),
required AS (
    FROM keys
    UNION ALL SELECT model, column_name FROM links
    UNION ALL VALUES ('fact_inventory', 'movement_type'), ('fact_expenses', 'amount')
),
listed (model, column_name, accepted) AS (
    VALUES ('fact_inventory', 'movement_type', ['in', 'out', 'adjustment']),
           ('dim_expense_category', 'expense_kind', ['fixed', 'variable'])
)
SELECT model, column_name, 'unique' AS test_name, count(value) FILTER (n > 1) AS failures
FROM keys LEFT JOIN counted USING (model, column_name) GROUP BY model, column_name
UNION ALL
SELECT model, column_name, 'not_null', coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT
FROM required LEFT JOIN counted USING (model, column_name) GROUP BY model, column_name
UNION ALL
SELECT model, column_name, 'accepted_values', count(value) FILTER (NOT list_contains(accepted, value))
FROM listed LEFT JOIN counted USING (model, column_name) GROUP BY model, column_name
UNION ALL
SELECT l.model, l.column_name, 'relationships',
       coalesce(sum(c.n) FILTER (c.value IS NOT NULL AND p.value IS NULL), 0)::BIGINT
FROM links l
LEFT JOIN counted c ON c.model = l.model AND c.column_name = l.column_name
LEFT JOIN counted p ON p.model = l.parent AND p.column_name = 'id' AND p.value = c.value
GROUP BY l.model, l.column_name
