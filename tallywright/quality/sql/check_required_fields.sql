WITH fields AS (
    SELECT entry_id, kind, load_period, unnest([
        ('party_name', party_name IS NULL AND kind IN ('customer', 'purchase')),
        ('type_name', type_name IS NULL AND kind IN ('customer', 'sale', 'batch', 'expense')),
        ('id_number', id_number IS NULL AND kind IN ('sale', 'receipt', 'return')),
        ('item_name', item_name IS NULL AND kind IN ('purchase', 'order', 'batch', 'return')),
        ('quantity', quantity IS NULL AND kind = 'purchase'),
        ('unit_price', unit_price IS NULL AND kind = 'purchase'),
        ('order_number', order_number IS NULL AND kind IN ('order', 'order_patch', 'batch')),
        ('units', units IS NULL AND kind IN ('order', 'batch', 'return')),
        ('amount', amount IS NULL AND kind IN ('batch', 'expense', 'receipt')),
        ('labour_cost', labour_cost IS NULL AND kind = 'batch'),
        ('sale_date', sale_date IS NULL AND kind = 'return'),
        ('line_id', line_id IS NULL AND kind IN ('line_update', 'line_delete')),
        ('sale_id', sale_id IS NULL AND kind = 'sale_delete'),
        ('session_id', session_id IS NULL AND kind IN ('cash_open', 'cash_close'))
    ]) AS field
    FROM entries
)
SELECT entry_id, field[1] AS column_name, kind, load_period FROM fields WHERE field[2]
