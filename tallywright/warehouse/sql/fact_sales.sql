WITH in_cents AS (
    SELECT *, ((revenue - cost) * 100)::HUGEINT AS margin, (revenue * 100)::HUGEINT AS whole FROM sales
)
SELECT line_id AS sale_line_id, strftime(sale_date, '%Y%m%d')::INT AS date_key, customer_id, product_id,
       sale_type_id, user_id, sale_id, quantity::BIGINT AS quantity, unit_price::DECIMAL(18, 2) AS unit_price,
       revenue AS subtotal, standard_cost::DECIMAL(18, 2) AS standard_cost, cost AS total_cost,
       (revenue - cost)::DECIMAL(18, 2) AS gross_margin,
       (if(whole > 0, sign(margin) * ((abs(margin) * 20000 + whole) // (2 * whole)), 0)::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS margin_pct
FROM in_cents
