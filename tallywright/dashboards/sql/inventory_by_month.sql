SELECT year(movement_date)::INT AS year, month(movement_date)::INT AS month,
       monthname(movement_date) AS month_name,
       (sum(quantity) FILTER (movement_type = 'in'))::DECIMAL(18, 2) AS material_in,
       (sum(quantity) FILTER (movement_type = 'out'))::DECIMAL(18, 2) AS material_out
FROM material_movement WHERE movement_type IN ('in', 'out') GROUP BY ALL
