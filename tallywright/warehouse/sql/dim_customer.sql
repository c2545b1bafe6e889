SELECT c.customer_id, c.id_number AS document, c.customer_name AS name,
       coalesce(c.legal_name, c.customer_name) AS legal_name, t.entry_name AS customer_type, c.address, c.phone,
       c.email, c.credit_limit::DECIMAL(18, 2) AS credit_limit, c.status, c.active
FROM customers c
LEFT JOIN master_entry t ON t.entity = 'customer_type' AND t.master_id = c.customer_type_id
