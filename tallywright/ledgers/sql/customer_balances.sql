SELECT c.customer_id, c.balance::DECIMAL(18, 2) AS opening_balance, coalesce(r.paid, 0)::DECIMAL(18, 2) AS paid,
       if(r.paid IS NULL, c.balance, greatest(c.balance - r.paid, 0))::DECIMAL(18, 2) AS balance,
       if(r.paid IS NOT NULL AND c.balance - r.paid <= 0, 'active', c.status) AS status
FROM customers c
LEFT JOIN (SELECT customer_id, sum(paid) AS paid FROM receivables WHERE payments > 0 GROUP BY ALL) r
    ON r.customer_id = c.customer_id
