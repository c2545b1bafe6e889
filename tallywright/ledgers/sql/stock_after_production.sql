SELECT product_id, coalesce(b.units, 0)::BIGINT AS produced,
       (coalesce(s.available, 0) + coalesce(b.units, 0))::BIGINT AS available,
       coalesce(s.reserved, 0) AS reserved, coalesce(s.reorder_point, 5) AS reorder_point,
       s.available IS NULL AS inserted
FROM (SELECT * FROM product WHERE available IS NOT NULL) s
FULL JOIN (SELECT product_id, sum(quantity) AS units FROM production_batch GROUP BY ALL) b USING (product_id)
