WITH batches AS (
    SELECT batch_id, product_id, batch_date, quantity, CAST(material_cost + labour_cost AS DECIMAL(18, 2)) AS spent,
           coalesce(total_cost, spent) AS total_cost,
           coalesce(unit_cost, CAST(IF(quantity > 0, spent / quantity, 0) AS DECIMAL(18, 4))) AS exact_cost
    FROM {layer}.production_batch
)
SELECT batch_id, product_name, batch_date, quantity, total_cost, CAST(exact_cost AS DECIMAL(18, 2)) AS unit_cost,
       CAST(retail_price - exact_cost AS DECIMAL(18, 2)) AS retail_margin,
       CAST(wholesale_price - exact_cost AS DECIMAL(18, 2)) AS wholesale_margin
FROM batches JOIN {layer}.product USING (product_id)
