-- The terms that the definitions of all jobs are written in.
WITH customers AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_no DESC) = 1
),
entries AS (SELECT DISTINCT * FROM load_entry),
cash AS (SELECT DISTINCT * FROM cash_movement),
master_ids AS (SELECT entity, entry_name, min(master_id) AS id FROM master_entry GROUP BY ALL),
user_ids AS (SELECT email, min(master_id) AS user_id FROM master_entry WHERE entity = 'user' GROUP BY ALL),
product_ids AS (SELECT product_name, min(product_id) AS product_id FROM product GROUP BY ALL),
customer_ids AS (SELECT id_number, min(customer_id) AS customer_id FROM customers GROUP BY ALL),
sales AS (
    SELECT d.line_id, d.sale_id, d.product_id, d.quantity, d.unit_price, d.created_at,
           h.sale_date, h.customer_id, h.sale_type_id, h.user_id, p.product_name, p.standard_cost,
           d.subtotal AS stored_subtotal,
           coalesce(d.subtotal, d.quantity * d.unit_price)::DECIMAL(18, 2) AS revenue,
           (d.quantity * p.standard_cost)::DECIMAL(18, 2) AS cost
    FROM sale_detail d
    JOIN sale_header h ON h.sale_id = d.sale_id
    JOIN product p ON p.product_id = d.product_id
),
monthly_sales AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM sales GROUP BY ALL
),
-- Quotients of decimals are rounded in whole numbers, because DuckDB would divide them as doubles.
batches AS (
    SELECT * EXCLUDE (total_cost, unit_cost),
           coalesce(total_cost, material_cost + labour_cost)::DECIMAL(18, 2) AS total_cost,
           ((material_cost + labour_cost) * 100)::HUGEINT AS cost_cents,
           coalesce(unit_cost, CASE WHEN quantity > 0
               THEN (sign(cost_cents) * ((abs(cost_cents) * 200 + quantity) // (2 * quantity::HUGEINT)))::BIGINT
               ELSE 0 END * 0.0001)::DECIMAL(18, 4) AS unit_cost
    FROM production_batch
),
calendar AS (
    SELECT sale_date AS date FROM sale_header
    UNION SELECT batch_date FROM production_batch
    UNION SELECT movement_date FROM material_movement
    UNION SELECT expense_date FROM expense
),
calendar_months AS (
    SELECT DISTINCT date_trunc('month', date)::DATE AS month_start, year(date)::INT AS year,
           month(date)::INT AS month
    FROM calendar
),
selections AS (
    SELECT date, unnest(['all', strftime(date, '%Y'), strftime(date, '%Y-%m')]) AS period_key FROM calendar
),
payments AS (
    SELECT ref_id AS sale_id, amount, make_timestamp(epoch_us(moved_at))::DATE AS paid_on
    FROM cash WHERE ref_table = 'receivable' AND amount > 0
),
receivables AS (
    SELECT h.sale_id, h.customer_id, h.sale_date, h.sale_date + 30 AS due_date, h.total,
           count(p.amount) AS payments, coalesce(sum(p.amount), 0)::DECIMAL(18, 2) AS paid,
           greatest(h.total - paid, 0)::DECIMAL(18, 2) AS balance,
           CASE WHEN balance = 0 THEN 'paid' WHEN paid > 0 THEN 'partial' ELSE 'pending' END AS status
    FROM sale_header h
    JOIN master_entry t ON t.master_id = h.sale_type_id AND t.entity = 'sale_type' AND t.entry_name = 'Credit'
    LEFT JOIN payments p ON p.sale_id = h.sale_id
    WHERE h.total > 0
    GROUP BY h.sale_id, h.customer_id, h.sale_date, h.total
),
materials AS (
    SELECT m.* EXCLUDE (stock), m.master_id AS material_id, f.last_movement_date,
           coalesce(f.qty_in, 0)::DECIMAL(18, 2) AS received, coalesce(f.qty_out, 0)::DECIMAL(18, 2) AS consumed,
           (coalesce(m.stock, 0) + received - consumed)::DECIMAL(18, 2) AS stock
    FROM master_entry m
    LEFT JOIN (
        SELECT material_id, max(movement_date) AS last_movement_date,
               sum(quantity) FILTER (movement_type = 'in') AS qty_in,
               sum(quantity) FILTER (movement_type = 'out') AS qty_out
        FROM material_movement WHERE movement_type IN ('in', 'out') GROUP BY ALL
    ) f ON f.material_id = m.master_id
    WHERE m.entity = 'material'
),
product_flows AS (
    SELECT p.*, b.units IS NOT NULL AS has_batch, coalesce(b.units, 0)::BIGINT AS produced,
           coalesce(d.units, 0)::BIGINT AS sold
    FROM product p
    LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM production_batch GROUP BY ALL) b USING (product_id)
    LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM sale_detail GROUP BY ALL) d USING (product_id)
),
consumption AS (
    SELECT e.batch_id, e.line_no::INT AS line_no, e.order_id, m.id AS material_id,
           e.element.quantity AS quantity, e.element.unit_cost AS unit_cost,
           round(e.element.quantity::DECIMAL(20, 2) * e.element.unit_cost, 2)::DECIMAL(18, 2) AS total_cost
    FROM (
        SELECT b.batch_id, b.order_id, unnest(o.material_list) AS element,
               generate_subscripts(o.material_list, 1) AS line_no
        FROM production_batch b JOIN production_order o USING (order_id)
    ) e
    JOIN master_ids m ON m.entity = 'material' AND m.entry_name = e.element.material_name
    WHERE e.element.quantity > 0 AND e.element.unit_cost >= 0
),
corrected_lines AS (
    SELECT d.line_id, d.sale_id, coalesce(u.product_id, d.product_id) AS product_id,
           coalesce(u.units, d.quantity) AS quantity, coalesce(u.unit_price, d.unit_price) AS unit_price,
           d.subtotal, u.line_id IS NOT NULL AS corrected
    FROM sale_detail d
    LEFT JOIN (
        SELECT line_id, arg_max(product_id, entry_id) AS product_id, arg_max(units, entry_id) AS units,
               arg_max(unit_price, entry_id) AS unit_price
        FROM entries WHERE kind = 'line_update' GROUP BY line_id
    ) u ON u.line_id = d.line_id
    WHERE NOT EXISTS (FROM entries x WHERE x.kind = 'line_delete' AND x.line_id = d.line_id)
),
return_requests AS (
    SELECT e.entry_id, e.entry_date, e.units, e.amount, l.sale_id, l.line_id, l.product_id
    FROM entries e
    LEFT JOIN (SELECT s.*, c.id_number FROM sales s JOIN customers c USING (customer_id)) l
        ON l.id_number = e.id_number AND l.product_name = e.item_name AND l.sale_date = e.sale_date
    WHERE e.kind = 'return' AND e.units > 0
    QUALIFY row_number() OVER (PARTITION BY e.entry_id ORDER BY l.line_id) = 1
),
sessions AS (
    SELECT o.session_id, o.till, o.entry_date AS open_date, o.amount AS counted,
           (SELECT arg_min(c.entry_date, c.entry_id) FROM entries c
            WHERE c.kind = 'cash_close' AND c.session_id = o.session_id) AS close_date,
           (SELECT coalesce(sum(m.amount), 0) FROM cash m
            WHERE m.session_id = o.session_id AND m.flow = 'inflow')::DECIMAL(18, 2) AS inflow,
           (SELECT coalesce(sum(m.amount), 0) FROM cash m
            WHERE m.session_id = o.session_id AND m.flow <> 'inflow')::DECIMAL(18, 2) AS outflow
    FROM entries o
    WHERE o.kind = 'cash_open' AND o.session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.session_id ORDER BY o.entry_id) = 1
),
document_lines AS (
    SELECT e.entry_id, e.line_no::INT AS line_no, p.product_id, e.line.quantity AS quantity,
           e.line.unit_price AS unit_price
    FROM (
        SELECT entry_id, unnest(doc_lines) AS line, generate_subscripts(doc_lines, 1) AS line_no
        FROM entries WHERE kind = 'sale'
    ) e
    JOIN product_ids p ON p.product_name = e.line.product_name
),
valid_sales AS (
    SELECT e.entry_id, e.entry_date, e.user_email, c.customer_id, t.id AS sale_type_id
    FROM entries e
    JOIN customer_ids c ON c.id_number = e.id_number
    JOIN master_ids t ON t.entity = 'sale_type' AND t.entry_name = e.type_name
    WHERE e.kind = 'sale' AND NOT EXISTS (
        FROM document_lines l WHERE l.entry_id = e.entry_id AND (l.quantity > 0 AND l.unit_price >= 0) IS NOT TRUE
    )
),
valid_purchases AS (
    SELECT e.entry_id, e.entry_date, e.quantity, e.unit_price, s.id AS supplier_id, m.id AS material_id
    FROM entries e
    JOIN master_ids s ON s.entity = 'supplier' AND s.entry_name = e.party_name
    JOIN master_ids m ON m.entity = 'material' AND m.entry_name = e.item_name
    WHERE e.kind = 'purchase' AND e.quantity > 0 AND e.unit_price >= 0
),
valid_batches AS (
    SELECT e.entry_id, e.entry_date, e.units, e.amount, e.labour_cost, o.order_id, p.product_id,
           d.id AS destination_id
    FROM entries e
    JOIN (SELECT order_number, min(order_id) AS order_id FROM production_order GROUP BY ALL) o
        ON o.order_number = e.order_number
    JOIN product_ids p ON p.product_name = e.item_name
    JOIN master_ids d ON d.entity = 'destination' AND d.entry_name = e.type_name
    WHERE e.kind = 'batch' AND e.units > 0 AND e.amount >= 0 AND e.labour_cost >= 0
),
valid_expenses AS (
    SELECT e.entry_id, e.entry_date, e.user_email, e.amount, e.notes, c.id AS category_id
    FROM entries e
    JOIN master_ids c ON c.entity = 'expense_category' AND c.entry_name = e.type_name
    WHERE e.kind = 'expense' AND e.amount >= 0
)
