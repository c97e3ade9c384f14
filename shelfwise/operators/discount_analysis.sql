-- Discount, sales, cost, shipping and returns per code, day, place, channel, warehouse, customer, salesperson.
WITH orders AS (
  SELECT * FROM sales_orders
  WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
lines AS (
  SELECT o.order_id, o.order_date, o.state, o.shipment_country_name, o.shipment_region_name,
         o.shipment_address_city, o.channel_name, o.warehouse_name, o.customer_name, o.sales_person_name, l.*,
         (l.line_type = 'sale' AND o.state IN ('done', 'processing')
          AND NOT lower(l.product_code) LIKE '%ship%') AS is_sold,
         o.state IN ('done', 'processing') AS is_live
  FROM orders o, unnest(o.lines) AS t(l)
),
g AS (
  SELECT lower(product_code) AS prod_code, order_date, shipment_country_name, shipment_region_name,
         shipment_address_city, channel_name, warehouse_name, customer_name, sales_person_name,
         CAST(max(CASE WHEN is_sold THEN 1 ELSE 0 END) AS BIGINT) AS products,
         CAST(count(DISTINCT CASE WHEN is_sold THEN order_id END) AS BIGINT) AS orders,
         CAST(coalesce(sum(CASE WHEN is_sold THEN quantity END), 0) AS DECIMAL(28,4)) AS quantity,
         CAST(coalesce(sum(CASE WHEN is_sold THEN (list_price - unit_price) * quantity END), 0) AS DECIMAL(28,4)) AS discount,
         avg(CASE WHEN is_sold AND list_price > 0
                  THEN CAST(list_price - unit_price AS DOUBLE) / CAST(list_price AS DOUBLE) ELSE 0.0 END) AS discount_percent,
         CAST(coalesce(sum(CASE WHEN is_sold THEN quantity * list_price END), 0) AS DECIMAL(28,4)) AS product_sales,
         CAST(coalesce(sum(CASE WHEN is_sold THEN cost_price_cpny_ccy_cache END), 0) AS DECIMAL(28,4)) AS cogs,
         CAST(coalesce(sum(CASE WHEN is_live THEN gross_profit_cpny_ccy_cache END), 0) AS DECIMAL(28,4)) AS gross_profit,
         CAST(coalesce(sum(CASE WHEN line_type = 'sale' AND is_live AND lower(product_code) LIKE '%ship%'
                                THEN quantity * list_price END), 0) AS DECIMAL(28,4)) AS shipping,
         CAST(coalesce(sum(CASE WHEN line_type = 'return' AND is_live THEN abs(quantity * list_price) END), 0)
              AS DECIMAL(28,4)) AS returned
  FROM lines GROUP BY ALL
)
SELECT *, CASE WHEN product_sales > 0 THEN CAST(gross_profit AS DOUBLE) / CAST(product_sales AS DOUBLE) ELSE 0.0 END AS margin,
       CAST(product_sales - discount - returned AS DECIMAL(28,4)) AS net_sales
FROM g
