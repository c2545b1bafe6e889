SELECT 'fact_sales' AS table_name, count(*) AS row_count, sum(revenue)::DECIMAL(18, 2) AS revenue FROM sales
UNION ALL SELECT 'sales_by_product', count(DISTINCT product_id), sum(revenue)::DECIMAL(18, 2) FROM sales
UNION ALL
SELECT 'sales_detail_report', count(*), sum(revenue)::DECIMAL(18, 2)
FROM sales s
JOIN customers c USING (customer_id)
JOIN master_entry ct ON ct.entity = 'customer_type' AND ct.master_id = c.customer_type_id
JOIN master_entry st ON st.entity = 'sale_type' AND st.master_id = s.sale_type_id
