SELECT (2 - grouping(d.entry_name))::INT AS depth, p.product_id, d.entry_name AS destination, p.product_name,
       sum(b.quantity)::BIGINT AS units_produced, sum(b.material_cost)::DECIMAL(18, 2) AS raw_material_cost,
       sum(b.total_cost)::DECIMAL(18, 2) AS production_cost,
       coalesce(production_cost / nullif(units_produced, 0), 0) AS actual_unit_cost,
       coalesce((p.retail_price - actual_unit_cost) / nullif(p.retail_price, 0), 0) AS margin_ratio
FROM batches b
LEFT JOIN product p ON p.product_id = b.product_id
LEFT JOIN master_entry d ON d.entity = 'destination' AND d.master_id = b.destination_id
GROUP BY p.product_id, p.product_name, p.retail_price, ROLLUP (d.entry_name)
