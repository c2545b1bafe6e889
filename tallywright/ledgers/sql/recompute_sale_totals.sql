SELECT h.sale_id, h.total::DECIMAL(18, 2) AS old_total,
       coalesce(sum(coalesce(d.subtotal, d.quantity * d.unit_price)), 0)::DECIMAL(18, 2) AS new_total,
       (new_total - old_total)::DECIMAL(18, 2) AS difference, count(d.line_id) AS line_count
FROM sale_header h LEFT JOIN sale_detail d ON d.sale_id = h.sale_id
GROUP BY h.sale_id, h.total
HAVING difference <> 0
