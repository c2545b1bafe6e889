WITH counted AS (
    SELECT *, last_day(movement_date) AS month_end FROM material_movement
    WHERE movement_type IN ('in', 'out') AND material_id IN (SELECT material_id FROM materials)
),
closings AS (
    SELECT m.master_id AS material_id, e.month_end,
           coalesce(sum(quantity) FILTER (movement_type = 'in' AND c.month_end = e.month_end), 0) AS received,
           coalesce(sum(quantity) FILTER (movement_type = 'out' AND c.month_end = e.month_end), 0) AS consumed,
           coalesce(any_value(m.stock), 0) + coalesce(sum(if(movement_type = 'in', quantity, -quantity)), 0) AS on_hand,
           (sum(total_value) FILTER (movement_type = 'in') * 100)::HUGEINT AS paid,
           (sum(quantity) FILTER (movement_type = 'in' AND total_value IS NOT NULL) * 100)::HUGEINT AS priced
    FROM master_entry m
    JOIN (SELECT DISTINCT month_end FROM counted) e ON m.entity = 'material'
    LEFT JOIN counted c ON c.material_id = m.master_id AND c.month_end <= e.month_end
    GROUP BY m.master_id, e.month_end
)
SELECT material_id, month_end, received::DECIMAL(18, 2) AS received, consumed::DECIMAL(18, 2) AS consumed,
       on_hand::DECIMAL(18, 2) AS stock,
       (if(priced > 0, sign(paid) * ((abs(paid) * 20000 + priced) // (2 * priced)), NULL)::BIGINT * 0.0001)
           ::DECIMAL(18, 4) AS unit_cost,
       round(on_hand::DECIMAL(20, 2) * unit_cost, 2)::DECIMAL(18, 2) AS stock_value
FROM closings
