-- Units per date, order, channel, product, state and line type, no upper date bound.
WITH orders AS (
  SELECT * FROM sales_orders
  WHERE order_date >= DATE '$month_start_minus_2y'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT o.order_date, o.order_id, o.channel_name, l.product_id, l.product_code, o.state,
       l.line_type AS sale_type, CAST(sum(l.quantity) AS DECIMAL(28,4)) AS quantity_sold
FROM orders o LEFT JOIN LATERAL (SELECT unnest(o.lines) AS l) t ON TRUE
GROUP BY ALL
