SELECT product_id, product_name AS name, standard_cost::DECIMAL(18, 2) AS standard_cost,
       retail_price::DECIMAL(18, 2) AS retail_price, wholesale_price::DECIMAL(18, 2) AS wholesale_price,
       (retail_price - standard_cost)::DECIMAL(18, 2) AS retail_margin,
       (wholesale_price - standard_cost)::DECIMAL(18, 2) AS wholesale_margin, active
FROM product
