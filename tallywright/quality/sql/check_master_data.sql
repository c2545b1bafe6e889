SELECT 'product' AS entity, product_id AS row_id, column_name, 'not_negative' AS rule_name
FROM (
    SELECT product_id,
           unnest(['standard_cost', 'retail_price', 'wholesale_price', 'available', 'reserved']) AS column_name,
           unnest([standard_cost < 0, retail_price < 0, wholesale_price < 0, available < 0, reserved < 0]) AS offends
    FROM product
) WHERE offends
UNION ALL
SELECT entity, row_id, column_name, 'unique'
FROM (
    SELECT 'product' AS entity, product_id AS row_id, 'product_name' AS column_name, product_name AS value FROM product
    UNION ALL SELECT entity, master_id, 'tax_number', tax_number FROM master_entry WHERE entity = 'supplier'
    UNION ALL SELECT entity, master_id, 'email', email FROM master_entry WHERE entity = 'user'
    UNION ALL SELECT entity, master_id, 'entry_name', entry_name FROM master_entry
    WHERE entity IN ('customer_type', 'sale_type', 'destination', 'unit', 'expense_category', 'material')
) QUALIFY count(value) OVER (PARTITION BY entity, value) > 1
UNION ALL
SELECT 'customer', customer_id, 'status', 'accepted_values' FROM customers
WHERE status NOT IN ('active', 'inactive', 'delinquent')
UNION ALL
SELECT entity, master_id, 'user_role', 'accepted_values' FROM master_entry
WHERE entity = 'user' AND user_role NOT IN ('admin', 'seller', 'production', 'accountant')
UNION ALL
SELECT entity, master_id, 'expense_kind', 'accepted_values' FROM master_entry
WHERE entity = 'expense_category' AND expense_kind NOT IN ('fixed', 'variable')
UNION ALL
SELECT entity, row_id, column_name, 'relationships'
FROM (
    SELECT 'customer' AS entity, customer_id AS row_id, 'customer_type_id' AS column_name, 'customer_type' AS parent,
           customer_type_id AS parent_id FROM customers
    UNION ALL SELECT entity, master_id, 'unit_id', 'unit', unit_id FROM materials
    UNION ALL SELECT entity, master_id, 'preferred_supplier_id', 'supplier', preferred_supplier_id FROM materials
) links
WHERE parent_id IS NOT NULL AND NOT EXISTS (FROM master_entry m WHERE m.entity = parent AND m.master_id = parent_id)
UNION ALL
SELECT entity, master_id, column_name, 'not_null'
FROM (
    SELECT entity, master_id, unnest(CASE entity
        WHEN 'user' THEN [if(email IS NULL, 'email', ''), if(user_role IS NULL, 'user_role', ''),
                          if(active IS NULL, 'active', '')]
        WHEN 'supplier' THEN [if(active IS NULL, 'active', '')]
        WHEN 'material' THEN [if(unit_id IS NULL, 'unit_id', ''), if(min_stock IS NULL, 'min_stock', ''),
                              if(stock IS NULL, 'stock', ''), if(active IS NULL, 'active', '')]
        WHEN 'expense_category' THEN [if(expense_kind IS NULL, 'expense_kind', '')] END) AS column_name
    FROM master_entry
) WHERE column_name <> ''
