SELECT c.customer_name, t.entry_name AS customer_type, sum(s.revenue)::DECIMAL(18, 2) AS revenue,
       sum(s.quantity)::BIGINT AS units,
       coalesce(sum(s.revenue - s.cost) / nullif(sum(s.revenue), 0), 0) AS margin_ratio
FROM sales s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN master_entry t ON t.entity = 'customer_type' AND t.master_id = c.customer_type_id
GROUP BY ALL
