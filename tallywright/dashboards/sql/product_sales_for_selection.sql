SELECT *, coalesce(revenue / nullif(sum(revenue) OVER (), 0), 0) AS share
FROM (
    SELECT product_id, product_name, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM sales WHERE year(sale_date) = 2026 AND monthname(sale_date) = 'April' GROUP BY ALL
)
