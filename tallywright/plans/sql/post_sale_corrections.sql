SELECT h.sale_id, h.total::DECIMAL(18, 2) AS old_total, coalesce(sum(l.amount), 0)::DECIMAL(18, 2) AS new_total,
       count(l.line_id) AS line_count, count(p.product_id) AS fact_lines,
       coalesce(sum(l.amount) FILTER (p.product_id IS NOT NULL), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(l.amount - p.standard_cost * l.quantity), 0)::DECIMAL(18, 2) AS gross_margin
FROM sale_header h
LEFT JOIN (
    SELECT *, coalesce(if(corrected, NULL, subtotal), quantity * unit_price) AS amount FROM corrected_lines
) l ON l.sale_id = h.sale_id
LEFT JOIN product p ON p.product_id = l.product_id
WHERE h.sale_id IN (
    SELECT d.sale_id FROM sale_detail d JOIN entries e USING (line_id) WHERE e.kind IN ('line_update', 'line_delete')
)
GROUP BY h.sale_id, h.total
