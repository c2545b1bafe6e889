SELECT session_id, till, open_date, close_date, coalesce(counted, 2000)::DECIMAL(18, 2) AS opening, inflow,
       outflow, (opening + inflow - outflow)::DECIMAL(18, 2) AS computed_balance,
       if(close_date IS NULL, NULL, computed_balance) AS closing,
       if(close_date IS NULL, 'open', 'closed') AS status
FROM sessions
