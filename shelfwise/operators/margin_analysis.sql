-- Margin per lower-cased code, day, country, channel, warehouse, customer and salesperson.
WITH orders AS (
  SELECT * FROM sales_orders
  WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
lines AS (
  SELECT o.order_id, o.order_date, o.state, o.shipment_country_name, o.channel_name, o.warehouse_name,
         o.customer_name, o.sales_person_name, l.*,
         (l.line_type = 'sale' AND o.state IN ('done', 'processing')
          AND NOT lower(l.product_code) LIKE '%ship%') AS is_sold
  FROM orders o, unnest(o.lines) AS t(l)
),
g AS (
  SELECT lower(product_code) AS prod_code, order_date, shipment_country_name, channel_name,
         warehouse_name, customer_name, sales_person_name,
         CAST(max(CASE WHEN is_sold THEN 1 ELSE 0 END) AS BIGINT) AS products,
         CAST(count(DISTINCT CASE WHEN is_sold THEN order_id END) AS BIGINT) AS orders,
         CAST(coalesce(sum(CASE WHEN is_sold THEN quantity END), 0) AS DECIMAL(28,4)) AS quantity,
         CAST(coalesce(sum(CASE WHEN list_price > unit_price AND NOT lower(product_code) LIKE '%ship%'
                                THEN (list_price - unit_price) * quantity END), 0) AS DECIMAL(28,4)) AS discount,
         CAST(coalesce(sum(CASE WHEN is_sold THEN quantity * list_price END), 0) AS DECIMAL(28,4)) AS product_sales,
         CAST(coalesce(sum(CASE WHEN is_sold THEN cost_price_cpny_ccy_cache END), 0) AS DECIMAL(28,4)) AS cogs,
         CAST(coalesce(sum(CASE WHEN state IN ('done', 'processing') THEN gross_profit_cpny_ccy_cache END), 0)
              AS DECIMAL(28,4)) AS gross_profit
  FROM lines GROUP BY ALL
),
r AS (
  SELECT *, CAST(gross_profit * 100000 AS HUGEINT) AS n, CAST(product_sales * 10000 AS HUGEINT) AS d FROM g
),
k AS (
  SELECT *, CASE WHEN d = 0 THEN NULL
                 WHEN n % d <> 0 AND ((n < 0) <> (d < 0)) THEN n // d - 1 ELSE n // d END AS idx
  FROM r
)
SELECT prod_code, order_date, shipment_country_name, channel_name, warehouse_name, customer_name,
       sales_person_name, products, orders, quantity, discount, product_sales, cogs, gross_profit,
       CASE WHEN product_sales <> 0 THEN CAST(gross_profit AS DOUBLE) / CAST(product_sales AS DOUBLE) END AS margin,
       CASE WHEN product_sales = 0 THEN 'No Sales' WHEN idx < 0 THEN 'Negative Margin'
            WHEN idx >= 10 THEN 'Above 100%'
            ELSE CAST(idx * 10 AS BIGINT) || '% - ' || CAST(idx * 10 + 10 AS BIGINT) || '%' END AS margin_bucket
FROM k
