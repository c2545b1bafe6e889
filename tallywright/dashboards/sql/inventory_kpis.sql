WITH flows AS (
    SELECT period_key, (sum(quantity) FILTER (movement_type = 'in'))::DECIMAL(18, 2) AS material_in,
           (sum(quantity) FILTER (movement_type = 'out'))::DECIMAL(18, 2) AS material_out,
           (sum(total_value) FILTER (movement_type = 'in'))::DECIMAL(18, 2) AS purchase_value,
           coalesce(material_in, 0) - coalesce(material_out, 0) AS net,
           (coalesce(material_in, 0) + net) / 2 AS mean_stock
    FROM material_movement JOIN selections ON date = movement_date GROUP BY period_key
)
SELECT period_key, material_in, material_out, purchase_value,
       if(material_out <> 0, material_in / material_out, 0) AS purchase_to_use_ratio,
       if(material_out <> 0, net / (material_out / 30), 0) AS days_of_inventory,
       if(mean_stock <> 0, material_out / mean_stock, 0) AS turnover
FROM flows
