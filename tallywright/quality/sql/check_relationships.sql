WITH refs (table_name, row_id, column_name, parent, id) AS (
    SELECT 'sale_detail', line_id, unnest(['sale_id', 'product_id']), unnest(['sale', 'product']),
           unnest([sale_id, product_id])
    FROM sale_detail
    UNION ALL
    SELECT 'sale_header', sale_id, unnest(['customer_id', 'sale_type_id', 'user_id']),
           unnest(['customer', 'master sale_type', 'master user']), unnest([customer_id, sale_type_id, user_id])
    FROM sale_header
    UNION ALL
    SELECT 'production_order', order_id, unnest(['product_id', 'owner_id']), unnest(['product', 'master user']),
           unnest([product_id, owner_id])
    FROM production_order
    UNION ALL
    SELECT 'production_batch', batch_id, unnest(['order_id', 'product_id', 'destination_id']),
           unnest(['order', 'product', 'master destination']), unnest([order_id, product_id, destination_id])
    FROM production_batch
    UNION ALL
    SELECT 'material_purchase', purchase_id, unnest(['supplier_id', 'material_id', 'user_id']),
           unnest(['master supplier', 'master material', 'master user']),
           unnest([supplier_id, material_id, user_id])
    FROM material_purchase
    UNION ALL
    SELECT 'material_movement', movement_id, 'material_id', 'master material', material_id FROM material_movement
    UNION ALL
    SELECT 'expense', expense_id, unnest(['category_id', 'user_id']),
           unnest(['master expense_category', 'master user']), unnest([category_id, user_id])
    FROM expense
),
parents (parent, id) AS (
    SELECT 'master ' || entity, master_id FROM master_entry
    UNION ALL SELECT 'sale', sale_id FROM sale_header
    UNION ALL SELECT 'customer', customer_id FROM customer_feed
    UNION ALL SELECT 'order', order_id FROM production_order
    UNION ALL SELECT 'product', product_id FROM product
)
SELECT table_name, column_name, row_id, id AS missing_id
FROM refs ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
