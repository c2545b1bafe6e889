SELECT m.year, m.month, s.revenue, y.revenue AS prior_year, p.revenue AS prior_month,
       (y.revenue * 1.20)::DECIMAL(18, 4) AS target,
       if(y.revenue <> 0, (coalesce(s.revenue, 0) - y.revenue) / y.revenue, 0) AS yoy_ratio,
       if(p.revenue <> 0, (coalesce(s.revenue, 0) - p.revenue) / p.revenue, 0) AS mom_ratio,
       year(s.month_start) || ' VS ' || (year(s.month_start) - 1) AS yoy_title,
       strftime(s.month_start, '%B %Y') || ' VS ' || strftime(s.month_start - INTERVAL 1 MONTH, '%B %Y')
           AS mom_title
FROM calendar_months m
LEFT JOIN monthly_sales s ON s.month_start = m.month_start
LEFT JOIN monthly_sales y ON y.month_start = m.month_start - INTERVAL 1 YEAR
LEFT JOIN monthly_sales p ON p.month_start = m.month_start - INTERVAL 1 MONTH
