-- Non-draft period orders with their products, once per distinct line quantity.
WITH orders AS (
  SELECT * FROM sales_orders
  WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of' AND state <> 'draft'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
pairs AS (
  SELECT DISTINCT o.id AS sales_order_id, o.order_number, o.state AS sales_state,
         o.order_date AS sales_order_date, l.product_id, l.quantity
  FROM orders o LEFT JOIN LATERAL (SELECT unnest(o.lines) AS l) t ON TRUE
)
SELECT sales_order_id, order_number, sales_state, sales_order_date, product_id FROM pairs
