SELECT sale_id, h.total IS NOT NULL AS has_header, h.total, count(d.line_id) AS line_count,
       coalesce(sum(d.quantity), 0)::BIGINT AS units
FROM sale_header h FULL JOIN sale_detail d USING (sale_id)
WHERE NOT EXISTS (FROM entries e WHERE e.kind = 'sale_delete' AND e.sale_id = h.sale_id)
GROUP BY ALL
