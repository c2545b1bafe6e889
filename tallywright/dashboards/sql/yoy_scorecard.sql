WITH years AS (
    SELECT m.year, sum(s.revenue)::DECIMAL(18, 2) AS revenue, sum(y.revenue)::DECIMAL(18, 2) AS prior_same_period,
           (SELECT sum(f.revenue) FROM monthly_sales f WHERE year(f.month_start) = m.year - 1)::DECIMAL(18, 2)
               AS prior_full_year
    FROM calendar_months m
    LEFT JOIN monthly_sales s ON s.month_start = m.month_start
    LEFT JOIN monthly_sales y ON y.month_start = m.month_start - INTERVAL 1 YEAR
    GROUP BY m.year
)
SELECT *, (prior_same_period * 1.20)::DECIMAL(18, 4) AS target,
       if(revenue IS NULL AND prior_same_period IS NULL, NULL,
          coalesce(revenue, 0) - coalesce(prior_same_period, 0))::DECIMAL(18, 2) AS change,
       if(prior_same_period <> 0, change / prior_same_period, 0) AS ratio,
       if(ratio >= 0, '▲', '▼') AS arrow, if(ratio >= 0, 'Green', 'Red') AS color
FROM years
