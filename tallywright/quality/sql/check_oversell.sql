WITH events AS (
    SELECT product_id, batch_date AS date, 0 AS turn, batch_id AS id, quantity AS change FROM production_batch
    UNION ALL SELECT product_id, sale_date, 1, line_id, -quantity FROM sales
),
running AS (
    SELECT e.*, p.available + sum(change) OVER (PARTITION BY e.product_id ORDER BY date, turn, id) AS stock
    FROM events e JOIN product p ON p.product_id = e.product_id
)
SELECT id AS line_id, product_id, date AS sale_date, -change AS quantity, stock::BIGINT AS stock_after
FROM running WHERE turn = 1 AND change < 0 AND stock < 0
