-- Products created by as_of + 7 days, each with its period sales per order and channel.
WITH orders AS (
  SELECT * FROM sales_orders
  WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
lines AS (
  SELECT o.order_id, o.channel_name, o.state, l.*,
         (l.line_type = 'sale' AND o.state IN ('done', 'processing')
          AND NOT lower(l.product_code) LIKE '%ship%') AS is_sold,
         (l.line_type = 'return' AND o.state IN ('done', 'processing')) AS is_ret
  FROM orders o, unnest(o.lines) AS t(l)
),
g AS (
  SELECT order_id, product_code, channel_name,
    CAST(coalesce(sum(CASE WHEN is_sold THEN quantity END), 0) AS DECIMAL(28,4)) AS gross_units,
    CAST(coalesce(sum(CASE WHEN is_sold THEN quantity * list_price END), 0) AS DECIMAL(28,4)) AS gross_sales,
    CAST(coalesce(sum(CASE WHEN is_sold THEN cost_price_cpny_ccy_cache END), 0) AS DECIMAL(28,4)) AS cost,
    CAST(coalesce(sum(CASE WHEN is_ret THEN abs(quantity) END), 0) AS DECIMAL(28,4)) AS returned_units,
    CAST(coalesce(sum(CASE WHEN is_ret THEN abs(quantity * list_price) END), 0) AS DECIMAL(28,4)) AS returns,
    CAST(coalesce(sum(CASE WHEN list_price > unit_price AND NOT lower(product_code) LIKE '%ship%'
                           THEN (list_price - unit_price) * quantity END), 0) AS DECIMAL(28,4)) AS discount
  FROM lines GROUP BY ALL
),
p AS (
  SELECT id AS product_id, code FROM products
  WHERE CAST(create_date AT TIME ZONE 'UTC' AS DATE) <= DATE '$as_of' + INTERVAL 7 DAY
)
SELECT p.product_id, p.code, g.order_id, g.channel_name, g.gross_units, g.gross_sales, g.cost,
       g.returned_units, g.returns, g.discount,
       CAST(g.gross_units - g.returned_units AS DECIMAL(28,4)) AS net_units,
       CAST(g.gross_sales - g.returns - g.discount AS DECIMAL(28,4)) AS net_value,
       CAST(g.gross_sales - g.cost AS DECIMAL(28,4)) AS gross_margin,
       CAST(g.gross_sales - g.returns - g.discount - g.cost AS DECIMAL(28,4)) AS net_margin
FROM p LEFT JOIN g ON g.product_code = p.code
