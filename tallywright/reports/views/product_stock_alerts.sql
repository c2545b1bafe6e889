WITH flows AS (
    SELECT product_id, sum(produced) AS produced, sum(net_sold) AS net_sold
    FROM (
        SELECT product_id, quantity AS produced, 0 AS net_sold FROM {layer}.production_batch
        UNION ALL SELECT product_id, NULL, quantity FROM {layer}.sale_detail
        UNION ALL SELECT product_id, NULL, -quantity FROM {returns}
    )
    GROUP BY product_id
),
stocked AS (
    SELECT product_id, product_name,
           zeroifnull(coalesce(available + produced, available, produced) - zeroifnull(net_sold)) AS available,
           zeroifnull(reserved) AS reserved, coalesce(reorder_point, {reorder_point}) AS reorder_point
    FROM {layer}.product LEFT JOIN flows USING (product_id)
    WHERE active
)
SELECT *, CASE WHEN available = 0 THEN 'OUT' WHEN available <= reorder_point THEN 'LOW' ELSE 'OK' END AS alert
FROM stocked
