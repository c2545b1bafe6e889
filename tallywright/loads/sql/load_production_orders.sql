WITH checked AS (
    SELECT e.entry_id,
           CASE e.load_period
               WHEN '2026-01' THEN regexp_replace(e.order_number, '^OP-2026-00', 'OP-2026-10')
               WHEN '2026-02' THEN regexp_replace(e.order_number, '^OP-2026-00', 'OP-2026-20')
               WHEN '2026-05' THEN regexp_replace(e.order_number, '^OP-2026-0([01])', 'OP-2026-5\1')
               ELSE e.order_number END AS order_number,
           CASE WHEN e.order_number IS NULL THEN 'no order number'
                WHEN p.product_id IS NULL THEN 'unknown product'
                WHEN (e.units > 0) IS NOT TRUE THEN 'units are not above 0'
                WHEN e.status NOT IN ('planned', 'in_progress', 'completed', 'cancelled') THEN 'unknown status'
           END AS fault
    FROM entries e LEFT JOIN product_ids p ON p.product_name = e.item_name
    WHERE e.kind = 'order'
),
judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN 'rejected'
        WHEN order_number IN (SELECT order_number FROM production_order) THEN 'skipped'
        WHEN entry_id > min(entry_id) FILTER (fault IS NULL) OVER (PARTITION BY order_number) THEN 'skipped'
        ELSE 'loaded' END AS outcome
    FROM checked
),
used_ids AS (
    SELECT coalesce(max(order_id), 0) AS id FROM production_order
    UNION ALL SELECT coalesce(max(order_id), 0) FROM production_batch
)
SELECT entry_id, order_number, outcome, if(outcome = 'skipped', 'already present', fault) AS reason,
       CASE WHEN outcome = 'loaded'
            THEN (SELECT max(id) FROM used_ids) + row_number() OVER (PARTITION BY outcome ORDER BY entry_id)
       END AS order_id
FROM judged
