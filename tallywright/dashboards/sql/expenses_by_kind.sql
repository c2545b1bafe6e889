SELECT *, coalesce(expenses / nullif(sum(expenses) OVER (PARTITION BY year, month), 0), 0) AS share
FROM (
    SELECT year(expense_date)::INT AS year, month(expense_date)::INT AS month, c.expense_kind,
           sum(amount)::DECIMAL(18, 2) AS expenses
    FROM expense LEFT JOIN master_entry c ON c.entity = 'expense_category' AND c.master_id = category_id
    GROUP BY ALL
)
