WITH customers AS (
    SELECT customer_id, max_by(customer_name, change_no) AS customer_name,
           max_by(customer_type_id, change_no) AS customer_type_id
    FROM {layer}.customer_feed GROUP BY customer_id
)
SELECT d.line_id, d.sale_id, h.sale_date, c.customer_name, ct.entry_name AS customer_type, st.entry_name AS sale_type,
       p.product_name, d.quantity, d.unit_price,
       CAST(coalesce(d.subtotal, d.quantity * d.unit_price) AS DECIMAL(18, 2)) AS subtotal,
       h.total AS sale_total, u.entry_name AS seller
FROM {layer}.sale_detail d
JOIN {layer}.sale_header h ON h.sale_id = d.sale_id
JOIN {layer}.product p ON p.product_id = d.product_id
JOIN customers c ON c.customer_id = h.customer_id
JOIN {layer}.master_entry ct ON ct.entity = 'customer_type' AND ct.master_id = c.customer_type_id
JOIN {layer}.master_entry st ON st.entity = 'sale_type' AND st.master_id = h.sale_type_id
LEFT JOIN {layer}.master_entry u ON u.entity = 'user' AND u.master_id = h.user_id
