SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, count(*) AS line_count,
       count(*) FILTER (created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00') AS new_lines,
       sum(revenue)::DECIMAL(18, 2) AS revenue, sum(revenue - cost)::DECIMAL(18, 2) AS gross_margin
FROM sales GROUP BY ALL
