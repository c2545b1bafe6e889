SELECT (2 - grouping(t.entry_name) - grouping(c.customer_name))::INT AS depth, t.entry_name AS customer_type,
       c.customer_name, sum(s.revenue)::DECIMAL(18, 2) AS revenue, sum(s.quantity)::BIGINT AS units,
       coalesce(sum(s.revenue - s.cost) / nullif(sum(s.revenue), 0), 0) AS margin_ratio,
       sum(s.revenue) / count(DISTINCT s.sale_id) AS average_ticket
FROM sales s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN master_entry t ON t.entity = 'customer_type' AND t.master_id = c.customer_type_id
GROUP BY ROLLUP (t.entry_name, c.customer_name)
HAVING count(*) > 0
