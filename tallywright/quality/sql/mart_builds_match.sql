WITH builds AS (
    SELECT line_id, cost, unnest(['staged', 'direct']) AS build,
           unnest([revenue, stored_subtotal])::DECIMAL(18, 2) AS subtotal
    FROM sales WHERE revenue IS DISTINCT FROM stored_subtotal
),
in_cents AS (
    SELECT *, ((subtotal - cost) * 100)::HUGEINT AS margin, (subtotal * 100)::HUGEINT AS whole FROM builds
)
SELECT build, line_id AS sale_line_id, subtotal, cost AS total_cost,
       (subtotal - cost)::DECIMAL(18, 2) AS gross_margin,
       (if(whole > 0, sign(margin) * ((abs(margin) * 20000 + whole) // (2 * whole)), 0)::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS margin_pct
FROM in_cents
