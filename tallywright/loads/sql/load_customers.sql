WITH typed AS (
    SELECT e.*, t.id AS customer_type_id, e.party_name IS NOT NULL AND t.id IS NOT NULL AS valid
    FROM entries e LEFT JOIN master_ids t ON t.entity = 'customer_type' AND t.entry_name = e.type_name
    WHERE e.kind = 'customer'
),
judged AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'rejected'
        WHEN EXISTS (FROM customers c WHERE c.id_number = e.id_number) THEN 'skipped'
        WHEN EXISTS (FROM typed o WHERE o.valid AND o.id_number = e.id_number AND o.entry_id < e.entry_id)
            THEN 'skipped'
        ELSE 'inserted' END AS outcome
    FROM typed e
)
SELECT entry_id, outcome,
       (SELECT coalesce(max(customer_id), 0) FROM customer_feed)
           + row_number() OVER (ORDER BY entry_id) AS customer_id,
       customer_type_id, coalesce(amount, 0)::DECIMAL(12, 2) AS credit_limit, 0::DECIMAL(12, 2) AS balance,
       'active' AS status
FROM judged WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT entry_id, outcome FROM judged WHERE outcome <> 'inserted'
