SELECT sale_id, customer_id, sale_date AS issue_date, due_date, total AS amount, total AS balance,
       'pending' AS status, 1 AS instalment, 1 AS instalments,
       if(sale_date <= DATE '2026-03-31', 1, 2) AS opened_in_run
FROM receivables
