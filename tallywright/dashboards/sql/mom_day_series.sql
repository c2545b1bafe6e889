WITH axis AS (SELECT *, unnest(range(1, 32))::INT AS day FROM calendar_months),
daily AS (
    SELECT date_trunc('month', sale_date) AS month_start, day(sale_date) AS day,
           sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM sales GROUP BY ALL
)
SELECT a.year, a.month, a.day, s.revenue, p.revenue AS prior_month
FROM axis a
LEFT JOIN daily s ON s.day = a.day AND s.month_start = a.month_start
LEFT JOIN daily p ON p.day = a.day AND p.month_start = a.month_start - INTERVAL 1 MONTH
