SELECT b.batch_id, strftime(b.batch_date, '%Y%m%d')::INT AS date_key, b.product_id, b.destination_id,
       o.owner_id AS user_id, b.order_id, o.order_number, b.quantity::BIGINT AS quantity,
       b.material_cost::DECIMAL(18, 2) AS material_cost, b.labour_cost::DECIMAL(18, 2) AS labour_cost,
       b.total_cost, b.unit_cost
FROM batches b LEFT JOIN production_order o ON o.order_id = b.order_id
