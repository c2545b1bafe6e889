SELECT p.product_id, p.produced, p.sold,
       (p.sold - (SELECT coalesce(sum(quantity), 0) FROM corrected_lines l WHERE l.product_id = p.product_id))::BIGINT
           AS corrected,
       (p.available + p.produced
           - (SELECT coalesce(sum(quantity), 0) FROM corrected_lines l WHERE l.product_id = p.product_id))::BIGINT
           AS available
FROM product_flows p WHERE p.available IS NOT NULL
