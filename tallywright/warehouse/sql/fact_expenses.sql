SELECT expense_id, strftime(expense_date, '%Y%m%d')::INT AS date_key, category_id, user_id,
       coalesce(expense_year, year(expense_date))::INT AS year,
       coalesce(expense_month, month(expense_date))::INT AS month, amount::DECIMAL(18, 2) AS amount, detail, voucher
FROM expense
