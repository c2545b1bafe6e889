SELECT * REPLACE (if(corrected, quantity * unit_price, subtotal)::DECIMAL(18, 2) AS subtotal)
FROM corrected_lines
