WITH requests AS (
    SELECT e.entry_id, e.load_period, coalesce(e.status, 'planned') AS first_status,
           CASE e.load_period
               WHEN '2026-01' THEN regexp_replace(e.order_number, '^OP-2026-00', 'OP-2026-10')
               WHEN '2026-02' THEN regexp_replace(e.order_number, '^OP-2026-00', 'OP-2026-20')
               WHEN '2026-05' THEN regexp_replace(e.order_number, '^OP-2026-0([01])', 'OP-2026-5\1')
               ELSE e.order_number END AS number,
           (number IS NOT NULL AND p.product_id IS NOT NULL AND e.units > 0
            AND first_status IN ('planned', 'in_progress', 'completed', 'cancelled')) IS TRUE AS is_valid
    FROM entries e LEFT JOIN product_ids p ON p.product_name = e.item_name
    WHERE e.kind = 'order'
),
firsts AS (
    SELECT * FROM requests WHERE is_valid AND number NOT IN (SELECT order_number FROM production_order)
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY load_period, entry_id) = 1
),
inserted AS (
    SELECT *, row_number() OVER (ORDER BY load_period, entry_id) + coalesce(greatest(
        (SELECT max(order_id) FROM production_order), (SELECT max(order_id) FROM production_batch)), 0) AS order_id
    FROM firsts
),
amendments AS (
    SELECT o.order_id, a.*, (a.load_period, a.entry_id, a.place) AS turn
    FROM (SELECT *, 1 AS place FROM entries UNION ALL BY NAME SELECT DISTINCT *, 2 AS place FROM followup_entry) a
    JOIN inserted o ON o.number = a.order_number AND o.load_period <= a.load_period
),
patched AS (
    SELECT order_id, arg_max(status, turn) AS status, arg_max(units, turn) AS units, arg_max(entry_date, turn) AS ended
    FROM amendments WHERE kind = 'order_patch' GROUP BY order_id
),
booked AS (
    SELECT order_id, count(*) AS batches FROM amendments a
    JOIN product_ids p ON p.product_name = a.item_name
    JOIN master_ids d ON d.entity = 'destination' AND d.entry_name = a.type_name
    WHERE kind = 'batch' AND units > 0 AND amount >= 0 AND labour_cost >= 0
    GROUP BY order_id
),
lists AS (
    SELECT entry_id, sum(round(element.quantity::DECIMAL(20, 2) * element.unit_cost, 2)) AS batch_value
    FROM (SELECT entry_id, unnest(material_list) AS element FROM order_material)
    JOIN master_ids m ON m.entity = 'material' AND m.entry_name = element.material_name
    WHERE element.quantity > 0 AND element.unit_cost >= 0
    GROUP BY entry_id
),
orders AS (
    SELECT entry_id, order_id, coalesce(status, first_status) AS status, coalesce(units, 0) AS produced_quantity,
           ended AS actual_end, coalesce(b.batches, 0) AS batches,
           coalesce(b.batches * batch_value, 0)::DECIMAL(18, 2) AS consumed_value
    FROM inserted LEFT JOIN patched USING (order_id) LEFT JOIN booked b USING (order_id)
    LEFT JOIN lists USING (entry_id)
)
SELECT entry_id, number AS order_number,
       CASE WHEN NOT is_valid THEN 'rejected' WHEN order_id IS NULL THEN 'skipped' ELSE 'inserted' END AS outcome,
       orders.* EXCLUDE (entry_id)
FROM requests LEFT JOIN orders USING (entry_id)
