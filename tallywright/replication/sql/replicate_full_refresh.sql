WITH copied (table_name, id, cells) AS (
    SELECT 'master_entry', master_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM master_entry
    UNION ALL SELECT 'product', product_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM product
    UNION ALL SELECT 'customer_feed', customer_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM customer_feed
    UNION ALL SELECT 'sale_header', sale_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM sale_header
    UNION ALL SELECT 'sale_detail', line_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM sale_detail
    UNION ALL SELECT 'expense', expense_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM expense
    UNION ALL SELECT 'production_order', order_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM production_order
    UNION ALL SELECT 'production_batch', batch_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM production_batch
    UNION ALL SELECT 'material_purchase', purchase_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM material_purchase
    UNION ALL SELECT 'material_movement', movement_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM material_movement
)
SELECT table_name, count(cells) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS min_id,
       max(id) AS max_id, coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM unnest([
    'master_entry', 'product', 'customer_feed', 'sale_header', 'sale_detail', 'expense', 'production_order',
    'production_batch', 'material_purchase', 'material_movement'
]) AS names (table_name)
LEFT JOIN copied USING (table_name)
GROUP BY ALL
