WITH at_every_grain AS (
    SELECT *, unnest(['all', 'year', 'quarter', 'month', 'day']) AS grain, unnest([
        'all', strftime(sale_date, '%Y'), strftime(sale_date, '%Y-Q') || quarter(sale_date),
        strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y-%m-%d')
    ]) AS period_key
    FROM sales
)
SELECT period_key, grain, sum(s.revenue)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS units,
       sum(s.revenue - cost)::DECIMAL(18, 2) AS gross_margin, count(DISTINCT sale_id) AS sale_count,
       coalesce(gross_margin / nullif(sum(s.revenue), 0), 0) AS margin_ratio,
       sum(s.revenue) / sale_count AS average_ticket
FROM at_every_grain s GROUP BY period_key, grain
