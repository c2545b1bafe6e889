WITH monthly AS (
    SELECT customer_id, date_trunc('month', sale_date)::DATE AS month_start, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM sales GROUP BY ALL
),
shifted AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly)
SELECT customer_id, m.year, m.month, a.revenue, b.revenue AS prior_month,
       (coalesce(a.revenue, 0) - coalesce(b.revenue, 0))::DECIMAL(18, 2) AS change,
       if(b.revenue <> 0, change / b.revenue, 0) AS ratio,
       if(ratio >= 0, '▲', '▼') AS arrow, if(ratio >= 0, 'Green', 'Red') AS color
FROM monthly a
FULL JOIN shifted b USING (customer_id, month_start)
JOIN calendar_months m USING (month_start)
