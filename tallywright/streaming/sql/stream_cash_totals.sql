SELECT session_id, count(*) AS movements, sum(if(flow = 'inflow', amount, 0))::DECIMAL(18, 2) AS inflow,
       sum(if(flow = 'inflow', 0, amount))::DECIMAL(18, 2) AS outflow, max(moved_at) AS last_moved_at
FROM cash GROUP BY ALL
