SELECT 'year' AS attribute, year::VARCHAR AS value, year AS position FROM calendar_months
UNION SELECT 'month_name', monthname(month_start), month FROM calendar_months
