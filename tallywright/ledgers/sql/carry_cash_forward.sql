WITH linked AS (
    SELECT *, (inflow - outflow)::DECIMAL(18, 2) AS net_flow,
           coalesce(lag(close_date) OVER (PARTITION BY till ORDER BY open_date, session_id) = open_date - 1, false)
               AS carried
    FROM sessions
),
chained AS (
    SELECT *, sum((NOT carried)::INT) OVER (PARTITION BY till ORDER BY open_date, session_id) AS chain FROM linked
),
balanced AS (
    SELECT *, 2000 + sum(net_flow) OVER (PARTITION BY till, chain ORDER BY open_date, session_id) AS running
    FROM chained
)
SELECT session_id, till, open_date, close_date, carried, (running - net_flow)::DECIMAL(18, 2) AS opening,
       net_flow, running::DECIMAL(18, 2) AS balance
FROM balanced
