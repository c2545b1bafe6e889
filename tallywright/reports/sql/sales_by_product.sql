WITH totals AS (
    SELECT product_id, product_name, standard_cost, count(*) AS lines, sum(quantity)::BIGINT AS units,
           (sum(unit_price) * 100)::HUGEINT AS prices, (sum(revenue) * 100)::HUGEINT AS earned,
           (sum(revenue - cost) * 100)::HUGEINT AS margin
    FROM sales GROUP BY ALL
)
SELECT product_id, product_name, standard_cost::DECIMAL(18, 2) AS standard_cost, units,
       (earned::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue,
       ((sign(prices) * ((abs(prices) * 2 + lines) // (2 * lines)))::BIGINT * 0.01)::DECIMAL(18, 2) AS mean_price,
       (margin::BIGINT * 0.01)::DECIMAL(18, 2) AS gross_margin,
       ((sign(margin) * sign(earned) * ((abs(margin) * 20000 + abs(earned)) // nullif(2 * abs(earned), 0)))::BIGINT
           * 0.01)::DECIMAL(18, 2) AS margin_pct
FROM totals
