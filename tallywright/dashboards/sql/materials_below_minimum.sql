WITH nets AS (
    SELECT period_key, material_id, sum(if(movement_type = 'in', quantity, -quantity)) AS net
    FROM material_movement JOIN selections ON date = movement_date GROUP BY ALL
),
grid AS (
    SELECT material_id, min_stock, unnest((SELECT list(DISTINCT period_key) FROM selections)) AS period_key
    FROM materials
)
SELECT period_key,
       nullif(count(material_id) FILTER (coalesce(net, 0) < coalesce(min_stock, 0)), 0) AS materials_below
FROM (SELECT DISTINCT period_key FROM selections)
LEFT JOIN grid USING (period_key)
LEFT JOIN nets USING (period_key, material_id)
GROUP BY ALL
