WITH documents (subject, id, worth) AS (
    SELECT 'purchase', purchase_id, coalesce(total, round(quantity::DECIMAL(20, 2) * unit_price, 2))::DECIMAL(18, 2)
    FROM material_purchase
    UNION ALL
    SELECT 'sale', sale_id, total FROM sale_header
    JOIN master_entry ON master_id = sale_type_id AND entity = 'sale_type' AND entry_name = 'Cash'
    UNION ALL SELECT 'expense', expense_id, amount FROM expense
),
ledgers (subject, id, postings, posted) AS (
    SELECT ref_table, ref_id, count(*), sum(total_value) FROM material_movement
    WHERE ref_table = 'purchase' GROUP BY ALL
    UNION ALL
    SELECT ref_table, ref_id, count(*), sum(amount) FROM cash WHERE ref_table IN ('sale', 'expense') GROUP BY ALL
)
SELECT subject, id AS document_id,
       CASE WHEN worth IS NULL THEN 'no_document' WHEN l.postings IS NULL THEN 'unposted' ELSE 'differs' END AS finding,
       worth AS expected, coalesce(l.postings, 0) AS postings, coalesce(l.posted, 0)::DECIMAL(18, 2) AS posted
FROM documents FULL JOIN ledgers l USING (subject, id)
WHERE worth IS DISTINCT FROM coalesce(l.posted, 0)
