WITH valid AS (
    SELECT entry_id FROM valid_sales
    UNION SELECT entry_id FROM valid_purchases
    UNION SELECT entry_id FROM valid_batches
    UNION SELECT entry_id FROM valid_expenses
)
SELECT e.load_period, e.kind, count(*) AS entries, count(v.entry_id) AS loaded,
       count(*) - count(v.entry_id) AS rejected
FROM entries e LEFT JOIN valid v ON v.entry_id = e.entry_id
WHERE e.kind IN ('sale', 'purchase', 'batch', 'expense')
GROUP BY ALL
