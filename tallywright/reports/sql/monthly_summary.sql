SELECT year, month, coalesce(s.income, 0)::DECIMAL(18, 2) AS income, e.expenses,
       (coalesce(s.income, 0) - e.expenses)::DECIMAL(18, 2) AS gross_profit
FROM (
    SELECT coalesce(expense_year, year(expense_date))::INT AS year,
           coalesce(expense_month, month(expense_date))::INT AS month, sum(amount)::DECIMAL(18, 2) AS expenses
    FROM expense GROUP BY ALL
) e
LEFT JOIN (
    SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, sum(total) AS income
    FROM sale_header GROUP BY ALL
) s USING (year, month)
