-- Units ordered and shipped per sales order, the last shipping, and the status that follows.
WITH lines AS (
  SELECT o.id AS order_id, o.order_number, o.order_date, l.id AS line_id, coalesce(l.quantity, 0) AS ordered
  FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id) = 1) o, unnest(o.lines) AS t(l)
  WHERE o.state IN ('done', 'processing') AND l.line_type = 'sale' AND NOT lower(l.product_code) LIKE '%ship%'
),
moves AS (
  SELECT m.order_line_id, sum(coalesce(m.quantity, 0)) AS shipped, max(s.shipped_at) AS last_shipped_at
  FROM shipments s, unnest(s.moves) AS t(m) WHERE s.state = 'done' AND m.move_type = 'outgoing' GROUP BY 1
),
sums AS (
  SELECT order_id, any_value(order_number) AS order_number, any_value(order_date) AS order_date, CAST(sum(ordered) AS DECIMAL(28,4)) AS ordered,
         CAST(coalesce(sum(shipped), 0) AS DECIMAL(28,4)) AS shipped, max(last_shipped_at) AS last_shipped_at
  FROM lines LEFT JOIN moves ON order_line_id = line_id GROUP BY 1
)
SELECT *, CASE WHEN shipped >= ordered THEN 'shipped' WHEN shipped > 0 THEN 'part shipped' ELSE 'open' END AS status FROM sums
