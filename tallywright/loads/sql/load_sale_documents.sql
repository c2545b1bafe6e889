WITH used_ids AS (
    SELECT coalesce(max(sale_id), 0) AS id FROM sale_header
    UNION ALL SELECT coalesce(max(sale_id), 0) FROM sale_detail
),
documents AS (
    SELECT *, (SELECT max(id) FROM used_ids) + row_number() OVER (ORDER BY entry_id) AS sale_id FROM valid_sales
)
SELECT d.entry_id, coalesce(l.line_no, 0) AS line_no, d.sale_id, d.entry_date AS sale_date, d.customer_id,
       d.sale_type_id, u.user_id, l.product_id, l.quantity, l.unit_price,
       (l.quantity * l.unit_price)::DECIMAL(18, 2) AS subtotal,
       coalesce(sum(subtotal) OVER (PARTITION BY d.entry_id), 0)::DECIMAL(18, 2) AS total
FROM documents d
LEFT JOIN document_lines l ON l.entry_id = d.entry_id
LEFT JOIN user_ids u ON u.email = d.user_email
