SELECT product_id, year(sale_date)::INT AS year, month(sale_date)::INT AS month, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(18, 2) AS revenue,
       sum(revenue - cost)::DECIMAL(18, 2) AS gross_margin
FROM sales GROUP BY ALL
