SELECT sale_id, customer_id, paid, balance, status FROM receivables
