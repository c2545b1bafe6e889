WITH remapped AS (
    SELECT entry_id, load_period, order_number AS old_number, CASE load_period
        WHEN '2026-01' THEN regexp_replace(order_number, '^OP-2026-00', 'OP-2026-10')
        WHEN '2026-02' THEN regexp_replace(order_number, '^OP-2026-00', 'OP-2026-20')
        WHEN '2026-05' THEN regexp_replace(order_number, '^OP-2026-0([01])', 'OP-2026-5\1')
        ELSE order_number END AS new_number
    FROM entries WHERE kind = 'order'
)
SELECT *, EXISTS (FROM remapped o WHERE o.new_number = r.new_number AND o.entry_id <> r.entry_id)
       OR EXISTS (FROM production_order o WHERE o.order_number = r.new_number) AS collides
FROM remapped r
