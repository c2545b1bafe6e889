SELECT m.material_id, m.stock AS stock_before, count(c.batch_id) AS movements,
       coalesce(sum(c.quantity), 0)::DECIMAL(18, 2) AS consumed,
       coalesce(sum(c.total_cost), 0)::DECIMAL(18, 2) AS consumed_value,
       (m.stock - coalesce(sum(c.quantity), 0))::DECIMAL(18, 2) AS stock_after
FROM materials m LEFT JOIN consumption c ON c.material_id = m.material_id
GROUP BY m.material_id, m.stock
