WITH receivables AS (
    SELECT h.sale_id, h.customer_id, h.sale_date AS issue_date, h.total AS amount, h.load_period,
           date_add(h.sale_date, coalesce(datediff(r.due_date, r.issue_date), {terms_days})) AS due_date
    FROM {layer}.sale_header h
    JOIN {layer}.master_entry t
        ON t.entity = 'sale_type' AND t.entry_name = '{credit_sale_type}' AND t.master_id = h.sale_type_id
    LEFT JOIN {layer}.receivable r ON r.sale_id = h.sale_id
    WHERE h.total > 0
),
at_tills AS (
    SELECT ref_id AS sale_id, sum(amount) AS paid
    FROM (SELECT DISTINCT cash_id, ref_id, amount FROM {layer}.cash_movement WHERE ref_table = 'receivable')
    WHERE amount > 0
    GROUP BY ref_id
),
allocated AS (SELECT sale_id, sum(amount) AS paid FROM {layer}.payment GROUP BY sale_id),
customers AS (
    SELECT customer_id, max_by(customer_name, change_no) AS customer_name FROM {layer}.customer_feed GROUP BY customer_id
),
-- The tills do not know the ids of loaded sales.
settled AS (
    SELECT r.*, IF(r.load_period IS NULL, zeroifnull(t.paid), 0) + zeroifnull(a.paid) AS paid
    FROM receivables r LEFT JOIN at_tills t ON t.sale_id = r.sale_id LEFT JOIN allocated a ON a.sale_id = r.sale_id
)
SELECT sale_id, customer_name, issue_date AS sale_date, amount, CAST(amount - paid AS DECIMAL(18, 2)) AS balance,
       due_date, IF(paid > 0, 'partial', 'pending') AS status,
       IF(due_date < DATE '{as_of}', 'OVERDUE', 'CURRENT') AS alert,
       greatest(datediff(DATE '{as_of}', due_date), 0) AS days_late
FROM settled JOIN customers USING (customer_id)
WHERE paid < amount
