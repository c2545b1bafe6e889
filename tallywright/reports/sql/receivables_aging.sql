SELECT r.sale_id, c.customer_name, r.sale_date, r.total::DECIMAL(18, 2) AS amount, r.balance, r.due_date,
       r.status, if(r.due_date < DATE '2026-05-31', 'OVERDUE', 'CURRENT') AS alert,
       greatest(DATE '2026-05-31' - r.due_date, 0)::INT AS days_late
FROM receivables r JOIN customers c ON c.customer_id = r.customer_id
WHERE r.balance > 0
