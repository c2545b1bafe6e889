WITH activity AS (
    SELECT user_id, year(sale_date) AS year, revenue FROM sales
    UNION ALL BY NAME
    SELECT o.owner_id AS user_id, year(b.batch_date) AS year, b.quantity
    FROM production_batch b LEFT JOIN production_order o ON o.order_id = b.order_id
    UNION ALL BY NAME
    SELECT user_id, year(expense_date) AS year, amount FROM expense
),
purchases AS (
    SELECT year(movement_date) AS year, sum(total_value)::DECIMAL(18, 2) AS purchase_value
    FROM material_movement WHERE movement_type = 'in' GROUP BY ALL
)
SELECT u.master_id AS user_id, a.year::INT AS year, u.entry_name AS user_name,
       sum(a.revenue)::DECIMAL(18, 2) AS revenue, sum(a.quantity)::BIGINT AS units_produced,
       sum(a.amount)::DECIMAL(18, 2) AS expenses, p.purchase_value
FROM activity a
LEFT JOIN master_entry u ON u.entity = 'user' AND u.master_id = a.user_id
LEFT JOIN purchases p ON p.year = a.year
GROUP BY ALL
