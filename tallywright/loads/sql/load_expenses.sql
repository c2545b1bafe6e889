SELECT e.entry_id,
       (SELECT coalesce(max(expense_id), 0) FROM expense) + row_number() OVER (ORDER BY e.entry_id) AS expense_id,
       e.entry_date AS expense_date, e.category_id, u.user_id, year(e.entry_date)::INT AS expense_year,
       month(e.entry_date)::INT AS expense_month, e.amount, e.notes AS detail
FROM valid_expenses e LEFT JOIN user_ids u ON u.email = e.user_email
