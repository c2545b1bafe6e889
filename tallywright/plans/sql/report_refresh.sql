SELECT m.year, m.month, monthname(m.month_start) AS month_name,
       (SELECT revenue FROM monthly_sales s WHERE s.month_start = m.month_start) AS revenue,
       (SELECT s.revenue FROM monthly_sales s
        WHERE s.month_start = m.month_start - INTERVAL 1 YEAR) AS prior_year_revenue,
       (SELECT sum(quantity) FROM production_batch
        WHERE date_trunc('month', batch_date) = m.month_start)::BIGINT AS units_produced,
       (SELECT sum(total_value) FROM material_movement
        WHERE movement_type = 'in'
          AND date_trunc('month', movement_date) = m.month_start)::DECIMAL(18, 2) AS purchase_value,
       (SELECT sum(amount) FROM expense
        WHERE date_trunc('month', expense_date) = m.month_start)::DECIMAL(18, 2) AS expenses
FROM calendar_months m
