SELECT o.order_id, o.order_number, o.ordered_quantity, count(b.batch_id) AS batches,
       coalesce(sum(b.quantity), 0)::BIGINT AS produced, produced - o.ordered_quantity AS quantity_variance,
       coalesce(sum(b.material_cost), 0)::DECIMAL(18, 2) AS material_cost,
       (coalesce(sum(b.material_cost), 0) - o.est_material_cost)::DECIMAL(18, 2) AS material_variance,
       coalesce(sum(b.labour_cost), 0)::DECIMAL(18, 2) AS labour_cost,
       (coalesce(sum(b.labour_cost), 0) - o.est_labour_cost)::DECIMAL(18, 2) AS labour_variance,
       (o.actual_end - o.planned_end)::INT AS days_late
FROM production_order o LEFT JOIN production_batch b USING (order_id)
GROUP BY o.order_id, o.order_number, o.ordered_quantity, o.est_material_cost, o.est_labour_cost, days_late
