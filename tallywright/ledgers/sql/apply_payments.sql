SELECT sale_id, total::DECIMAL(18, 2) AS amount, payments, paid, balance, status FROM receivables
