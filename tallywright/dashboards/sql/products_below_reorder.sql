WITH moves AS (
    SELECT product_id, batch_date AS date, quantity FROM production_batch
    UNION ALL SELECT product_id, sale_date, -quantity FROM sales
),
nets AS (SELECT period_key, product_id, sum(quantity) AS net FROM moves JOIN selections USING (date) GROUP BY ALL),
grid AS (SELECT product_id, unnest((SELECT list(DISTINCT period_key) FROM selections)) AS period_key FROM product)
SELECT period_key, nullif(count(product_id) FILTER (coalesce(net, 0) < 10), 0) AS products_below
FROM (SELECT DISTINCT period_key FROM selections)
LEFT JOIN grid USING (period_key)
LEFT JOIN nets USING (period_key, product_id)
GROUP BY ALL
