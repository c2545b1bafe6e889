SELECT *, (sum(revenue) OVER (PARTITION BY year(date), month(date) ORDER BY date))::DECIMAL(18, 2) AS revenue_mtd
FROM (
    SELECT date, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM calendar LEFT JOIN sales ON sale_date = date GROUP BY ALL
)
