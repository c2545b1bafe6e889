SELECT period_key, s.revenue, s.units, s.cost AS cost_of_sales,
       (s.revenue - s.cost)::DECIMAL(18, 2) AS gross_margin,
       if(s.revenue <> 0, gross_margin / s.revenue, 0) AS margin_ratio,
       coalesce(s.revenue / s.tickets, 0) AS average_ticket, b.production_cost, e.expenses
FROM (
    SELECT period_key, sum(revenue)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS units,
           sum(cost)::DECIMAL(18, 2) AS cost, count(DISTINCT sale_id) AS tickets
    FROM sales JOIN selections ON date = sale_date GROUP BY ALL
) s
FULL JOIN (
    SELECT period_key, sum(total_cost)::DECIMAL(18, 2) AS production_cost
    FROM batches JOIN selections ON date = batch_date GROUP BY ALL
) b USING (period_key)
FULL JOIN (
    SELECT period_key, sum(amount)::DECIMAL(18, 2) AS expenses
    FROM expense JOIN selections ON date = expense_date GROUP BY ALL
) e USING (period_key)
