WITH spent AS (
    SELECT coalesce(expense_year, year(expense_date)) AS year, coalesce(expense_month, month(expense_date)) AS month,
           CAST(sum(amount) AS DECIMAL(18, 2)) AS expenses
    FROM {layer}.expense GROUP BY ALL
),
earned AS (
    SELECT year(sale_date) AS year, month(sale_date) AS month, sum(total) AS sold FROM {layer}.sale_header GROUP BY ALL
)
SELECT year, month, CAST(zeroifnull(sold) AS DECIMAL(18, 2)) AS income, expenses,
       CAST(zeroifnull(sold) - expenses AS DECIMAL(18, 2)) AS gross_profit
FROM spent LEFT JOIN earned USING (year, month)
