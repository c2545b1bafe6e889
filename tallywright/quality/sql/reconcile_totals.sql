WITH amounts (subject, date, in_source, in_mart) AS (
    SELECT 'sales', sale_date, total, 0 FROM sale_header
    UNION ALL SELECT 'sales', sale_date, 0, revenue FROM sales
    UNION ALL SELECT 'expenses', expense_date, amount, amount FROM expense
),
keyed AS (
    SELECT subject, unnest(['all', strftime(date, '%Y-%m')]) AS period_key, in_source, in_mart FROM amounts
    UNION ALL VALUES ('sales', 'all', 0, 0), ('expenses', 'all', 0, 0)
)
SELECT subject, period_key, sum(in_source)::DECIMAL(18, 2) AS source_total,
       sum(in_mart)::DECIMAL(18, 2) AS mart_total, (source_total - mart_total)::DECIMAL(18, 2) AS difference,
       difference = 0 AS balanced
FROM keyed GROUP BY subject, period_key
