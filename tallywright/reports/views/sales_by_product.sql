WITH sold AS (
    SELECT product_id, sum(quantity) AS units,
           CAST(sum(coalesce(subtotal, quantity * unit_price)) AS DECIMAL(18, 2)) AS revenue,
           CAST(CAST(sum(unit_price) AS DECIMAL(18, 2)) / count(*) AS DECIMAL(18, 2)) AS mean_price
    FROM {layer}.sale_detail LEFT SEMI JOIN {layer}.sale_header USING (sale_id)
    GROUP BY product_id
)
SELECT product_id, product_name, CAST(standard_cost AS DECIMAL(18, 2)) AS standard_cost, units, revenue, mean_price,
       CAST(revenue - units * standard_cost AS DECIMAL(18, 2)) AS gross_margin,
       CAST(try_divide(gross_margin * 100, revenue) AS DECIMAL(18, 2)) AS margin_pct
FROM sold JOIN {layer}.product USING (product_id)
