SELECT *, CASE WHEN available = 0 THEN 'OUT' WHEN available <= reorder_point THEN 'LOW' ELSE 'OK' END AS alert
FROM (
    SELECT product_id, product_name,
           if(available IS NOT NULL OR has_batch, coalesce(available, 0) + produced - sold, 0) AS available,
           coalesce(reserved, 0) AS reserved, coalesce(reorder_point, 5) AS reorder_point
    FROM product_flows WHERE active
)
