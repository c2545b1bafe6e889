WITH month_ends AS (
    SELECT last_day(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))) AS month_end
    FROM (
        SELECT date_trunc('month', min(sale_date)) AS first_month, date_trunc('month', max(sale_date)) AS last_month
        FROM receivables
    )
),
positions AS (
    SELECT m.month_end, r.sale_date, r.due_date, r.total,
           r.total - coalesce(sum(p.amount) FILTER (p.paid_on <= m.month_end), 0) AS remainder
    FROM month_ends m
    JOIN receivables r ON r.sale_date <= m.month_end
    LEFT JOIN payments p ON p.sale_id = r.sale_id
    GROUP BY m.month_end, r.sale_id, r.sale_date, r.due_date, r.total
)
SELECT month_end, sum(if(last_day(sale_date) = month_end, total, 0))::DECIMAL(18, 2) AS issued,
       count(*) FILTER (remainder > 0) AS open_count, sum(greatest(remainder, 0))::DECIMAL(18, 2) AS outstanding,
       sum(if(due_date < month_end, greatest(remainder, 0), 0))::DECIMAL(18, 2) AS overdue
FROM positions GROUP BY month_end
