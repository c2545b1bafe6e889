SELECT b.batch_id, p.product_name, b.batch_date, b.quantity, b.total_cost,
       round(b.unit_cost, 2)::DECIMAL(18, 2) AS unit_cost,
       round(p.retail_price - b.unit_cost, 2)::DECIMAL(18, 2) AS retail_margin,
       round(p.wholesale_price - b.unit_cost, 2)::DECIMAL(18, 2) AS wholesale_margin
FROM batches b JOIN product p ON p.product_id = b.product_id
