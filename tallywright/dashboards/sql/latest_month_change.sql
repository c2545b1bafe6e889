WITH anchors AS (
    SELECT period_key, max(year(date))::INT AS anchor_year, max(month(date))::INT AS anchor_month,
           make_date(anchor_year, anchor_month, 1) AS anchor
    FROM selections WHERE period_key NOT LIKE '%-%' GROUP BY period_key
),
monthly_expenses AS (
    SELECT date_trunc('month', expense_date) AS month_start, sum(amount) AS amount FROM expense GROUP BY ALL
)
SELECT a.period_key, a.anchor_year, a.anchor_month,
       if(s0.revenue <> 0, (coalesce(s1.revenue, 0) - s0.revenue) / s0.revenue, 0) AS revenue_change,
       if(e0.amount <> 0, (coalesce(e1.amount, 0) - e0.amount) / e0.amount, 0) AS expense_change
FROM anchors a
LEFT JOIN monthly_sales s1 ON s1.month_start = a.anchor
LEFT JOIN monthly_sales s0 ON s0.month_start = a.anchor - INTERVAL 1 MONTH
LEFT JOIN monthly_expenses e1 ON e1.month_start = a.anchor
LEFT JOIN monthly_expenses e0 ON e0.month_start = a.anchor - INTERVAL 1 MONTH
