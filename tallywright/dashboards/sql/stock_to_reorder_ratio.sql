WITH grid AS (SELECT product_id, unnest((SELECT list(DISTINCT year) FROM calendar_months)) AS year FROM product)
SELECT product_id, year, produced, sold_all_time, (coalesce(produced, 0) - coalesce(sold_all_time, 0)) / 10 AS ratio
FROM grid
LEFT JOIN (
    SELECT product_id, year(batch_date)::INT AS year, sum(quantity)::BIGINT AS produced
    FROM production_batch GROUP BY ALL
) USING (product_id, year)
LEFT JOIN (SELECT product_id, sum(quantity)::BIGINT AS sold_all_time FROM sales GROUP BY ALL) USING (product_id)
WHERE produced IS NOT NULL OR sold_all_time IS NOT NULL
