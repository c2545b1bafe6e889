SELECT *, coalesce(1 - actual_unit_cost / (SELECT nullif(avg(retail_price), 0) FROM product), 0) AS margin_ratio
FROM (
    SELECT period_key, sum(quantity)::BIGINT AS units_produced, count(DISTINCT order_id) AS orders_completed,
           sum(total_cost)::DECIMAL(18, 2) AS production_cost,
           sum(material_cost)::DECIMAL(18, 2) AS raw_material_cost,
           coalesce(production_cost / nullif(units_produced, 0), 0) AS actual_unit_cost
    FROM batches JOIN selections ON date = batch_date GROUP BY period_key
)
