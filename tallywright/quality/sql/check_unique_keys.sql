WITH keys (table_name, column_name, key_value) AS (
    SELECT 'sale_detail', 'line_id', line_id::VARCHAR FROM sale_detail
    UNION ALL SELECT 'production_order', 'order_number', order_number FROM production_order
    UNION ALL SELECT 'cash_movement', 'cash_id', cash_id::VARCHAR FROM cash_movement
    UNION ALL SELECT 'load_entry', 'entry_id', entry_id::VARCHAR FROM load_entry
    UNION ALL SELECT 'material_purchase', 'invoice_number', invoice_number FROM material_purchase
    UNION ALL SELECT 'expense', 'voucher', voucher FROM expense
    UNION ALL SELECT 'customer_feed', 'id_number', id_number FROM customers
)
SELECT *, count(*) AS occurrences FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
