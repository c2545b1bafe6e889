WITH axis AS (
    SELECT DISTINCT year, unnest((SELECT list(DISTINCT month) FROM calendar_months)) AS month FROM calendar_months
)
SELECT a.year, a.month, monthname(make_date(a.year, a.month, 1)) AS month_name, s.revenue, y.revenue AS prior_year
FROM axis a
LEFT JOIN monthly_sales s ON s.month_start = make_date(a.year, a.month, 1)
LEFT JOIN monthly_sales y ON y.month_start = make_date(a.year - 1, a.month, 1)
