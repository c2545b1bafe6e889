SELECT *, max(type_value) FILTER (movement_type = 'in') OVER whole_year AS purchase_value,
       if(sum(type_value) OVER whole_year <> 0, type_value / sum(type_value) OVER whole_year, 0) AS share
FROM (
    SELECT year(movement_date)::INT AS year, movement_type, count(*) AS movements,
           sum(total_value)::DECIMAL(18, 2) AS type_value
    FROM material_movement GROUP BY ALL
)
WINDOW whole_year AS (PARTITION BY year)
