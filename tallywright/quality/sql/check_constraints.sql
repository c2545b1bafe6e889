WITH rules (table_name, row_id, rule) AS (
    SELECT 'sale_detail', line_id, unnest([
        ('quantity', 'positive', quantity > 0), ('unit_price', 'not_negative', unit_price >= 0)
    ]) FROM sale_detail
    UNION ALL SELECT 'sale_header', sale_id, ('total', 'not_negative', total >= 0) FROM sale_header
    UNION ALL SELECT 'production_order', order_id, unnest([
        ('ordered_quantity', 'positive', ordered_quantity > 0),
        ('order_number', 'length', length(order_number) <= 50),
        ('status', 'accepted_values', status IN ('planned', 'in_progress', 'completed', 'cancelled'))
    ]) FROM production_order
    UNION ALL SELECT 'production_batch', batch_id, unnest([
        ('quantity', 'positive', quantity > 0), ('material_cost', 'not_negative', material_cost >= 0),
        ('labour_cost', 'not_negative', labour_cost >= 0)
    ]) FROM production_batch
    UNION ALL SELECT 'material_purchase', purchase_id, unnest([
        ('quantity', 'positive', quantity > 0), ('unit_price', 'not_negative', unit_price >= 0),
        ('invoice_number', 'length', length(invoice_number) <= 50)
    ]) FROM material_purchase
    UNION ALL SELECT 'material_movement', movement_id,
        ('movement_type', 'accepted_values', movement_type IN ('in', 'out', 'adjustment'))
    FROM material_movement
    UNION ALL SELECT 'expense', expense_id, unnest([
        ('amount', 'not_negative', amount >= 0), ('voucher', 'length', length(voucher) <= 50)
    ]) FROM expense
    UNION ALL SELECT 'cash_movement', cash_id, unnest([
        ('amount', 'positive', amount > 0), ('concept', 'length', length(concept) <= 200),
        ('flow', 'accepted_values', flow IN ('inflow', 'outflow'))
    ]) FROM cash
)
SELECT table_name, rule[1] AS column_name, row_id, rule[2] AS rule_name FROM rules WHERE NOT rule[3]
