SELECT product_id, produced, sold, stock AS available,
       CASE WHEN stock = 0 THEN 'OUT' WHEN stock <= coalesce(reorder_point, 5) THEN 'LOW' ELSE 'OK' END AS alert
FROM (SELECT *, coalesce(available, 0) + produced - sold AS stock FROM product_flows) p
WHERE p.available IS NOT NULL OR has_batch
