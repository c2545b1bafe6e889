SELECT period_key, e.expenses, e.fixed_expenses, e.variable_expenses, s.revenue,
       if(s.revenue <> 0, e.expenses / s.revenue, 0) AS expense_to_sales_ratio
FROM (
    SELECT period_key, sum(amount)::DECIMAL(18, 2) AS expenses,
           (sum(amount) FILTER (c.expense_kind = 'fixed'))::DECIMAL(18, 2) AS fixed_expenses,
           (sum(amount) FILTER (c.expense_kind = 'variable'))::DECIMAL(18, 2) AS variable_expenses
    FROM expense
    JOIN selections ON date = expense_date
    LEFT JOIN master_entry c ON c.entity = 'expense_category' AND c.master_id = category_id
    GROUP BY ALL
) e
FULL JOIN (
    SELECT period_key, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM sales JOIN selections ON date = sale_date GROUP BY ALL
) s USING (period_key)
