SELECT o.order_id, o.order_number, coalesce(p.actual_end, o.actual_end) AS actual_end,
       coalesce(p.units, o.produced_quantity) AS produced_quantity, coalesce(p.status, o.status) AS status,
       if(p.patches IS NULL, o.updated_at, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS updated_at,
       coalesce(p.patches, 0) AS patches
FROM production_order o
LEFT JOIN (
    SELECT order_number, arg_max(entry_date, entry_id) AS actual_end, arg_max(units, entry_id) AS units,
           arg_max(status, entry_id) AS status, count(*) AS patches
    FROM entries WHERE kind = 'order_patch' GROUP BY order_number
) p ON p.order_number = o.order_number
