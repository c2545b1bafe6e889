SELECT 'material_stock_alerts' AS report, count(*) AS row_count,
       count(*) FILTER (stock = 0 OR stock <= coalesce(min_stock, 0)) AS needing_attention
FROM materials WHERE active AND unit_id IN (SELECT master_id FROM master_entry WHERE entity = 'unit')
UNION ALL
SELECT 'product_stock_alerts', count(*), count(*) FILTER (stock = 0 OR stock <= coalesce(reorder_point, 5))
FROM (
    SELECT reorder_point, if(available IS NOT NULL OR has_batch, coalesce(available, 0) + produced - sold, 0) AS stock
    FROM product_flows WHERE active
)
UNION ALL
SELECT 'receivables_aging', count(*), count(*) FILTER (due_date < DATE '2026-05-31')
FROM receivables SEMI JOIN customers USING (customer_id) WHERE balance > 0
UNION ALL
SELECT 'sales_by_product', count(*), count(*) FILTER (margin < 0)
FROM (SELECT sum(revenue - cost) AS margin FROM sales GROUP BY product_id)
UNION ALL
SELECT 'batch_profitability', count(*), count(*) FILTER (round(wholesale_price - unit_cost, 2) < 0)
FROM batches JOIN product USING (product_id)
UNION ALL
SELECT 'monthly_summary', count(*), count(*) FILTER (coalesce(income, 0) < spent)
FROM (
    SELECT coalesce(expense_year, year(expense_date)) AS year, coalesce(expense_month, month(expense_date)) AS month,
           sum(amount) AS spent
    FROM expense GROUP BY ALL
)
LEFT JOIN (
    SELECT year(sale_date) AS year, month(sale_date) AS month, sum(total) AS income FROM sale_header GROUP BY ALL
) USING (year, month)
UNION ALL
SELECT 'cash_statement', count(*), count(*) FILTER (coalesce(counted, 2000) + inflow - outflow < 0) FROM sessions
