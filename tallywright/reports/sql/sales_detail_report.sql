SELECT s.line_id, s.sale_id, s.sale_date, c.customer_name, ct.entry_name AS customer_type,
       st.entry_name AS sale_type, s.product_name, s.quantity, s.unit_price, s.revenue AS subtotal,
       h.total AS sale_total, u.entry_name AS seller
FROM sales s
JOIN sale_header h ON h.sale_id = s.sale_id
JOIN customers c ON c.customer_id = s.customer_id
JOIN master_entry ct ON ct.entity = 'customer_type' AND ct.master_id = c.customer_type_id
JOIN master_entry st ON st.entity = 'sale_type' AND st.master_id = s.sale_type_id
LEFT JOIN master_entry u ON u.entity = 'user' AND u.master_id = s.user_id
