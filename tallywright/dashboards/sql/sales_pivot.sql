SELECT coalesce(month(sale_date), 0)::INT AS month, coalesce(monthname(sale_date), 'Total') AS month_name,
       (sum(revenue) FILTER (year(sale_date) = 2024))::DECIMAL(18, 2) AS revenue_2024,
       (sum(revenue) FILTER (year(sale_date) = 2025))::DECIMAL(18, 2) AS revenue_2025,
       (sum(revenue) FILTER (year(sale_date) = 2026))::DECIMAL(18, 2) AS revenue_2026,
       sum(revenue)::DECIMAL(18, 2) AS revenue_total
FROM sales
GROUP BY GROUPING SETS ((month(sale_date), monthname(sale_date)), ())
HAVING count(*) > 0
