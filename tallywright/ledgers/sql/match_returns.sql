SELECT entry_id, sale_id, line_id, product_id, entry_date AS return_date, units AS quantity,
       coalesce(amount, 0)::DECIMAL(12, 2) AS refund
FROM return_requests
