SELECT p.product_id, p.produced, p.sold, coalesce(r.units, 0)::BIGINT AS returned,
       p.available + p.produced - p.sold + returned AS available
FROM product_flows p
LEFT JOIN (SELECT product_id, sum(units) AS units FROM return_requests GROUP BY ALL) r USING (product_id)
WHERE p.available IS NOT NULL
