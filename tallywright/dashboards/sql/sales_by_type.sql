SELECT *, coalesce(revenue / nullif(sum(revenue) OVER (PARTITION BY year, month), 0), 0) AS share
FROM (
    SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, t.entry_name AS sale_type,
           sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM sales s LEFT JOIN master_entry t ON t.entity = 'sale_type' AND t.master_id = s.sale_type_id
    GROUP BY ALL
)
