WITH stored AS (
    SELECT 'sale_header' AS table_name, year(sale_date) = 2025 AS in_year FROM sale_header
    UNION ALL SELECT 'production_order', year(start_date) = 2025 FROM production_order
    UNION ALL SELECT 'production_batch', year(batch_date) = 2025 FROM production_batch
    UNION ALL SELECT 'expense', year(expense_date) = 2025 FROM expense
    UNION ALL
    SELECT 'sale_detail', EXISTS (FROM sale_header h WHERE h.sale_id = d.sale_id AND year(h.sale_date) = 2025)
    FROM sale_detail d
    UNION ALL
    SELECT 'cash_movement', EXISTS (
        FROM entries e WHERE e.kind = 'cash_open' AND e.session_id = c.session_id AND year(e.entry_date) = 2025
    )
    FROM cash c
)
SELECT table_name, count(*) FILTER (NOT in_year) AS kept, count(*) FILTER (in_year) AS reloaded,
       count(in_year) AS rows_after
FROM unnest(['sale_header', 'sale_detail', 'production_order', 'production_batch', 'expense', 'cash_movement'])
    AS names (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
