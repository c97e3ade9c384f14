-- Monthly sales for every mix of channel, category and country, beside the same month a year earlier.
WITH sold AS (
  SELECT o.id, o.customer_id, o.order_date, date_trunc('month', o.order_date)::DATE AS month,
         coalesce(o.channel_name, '(Blank)') AS channel_name, coalesce(l.product_category, '(Blank)') AS product_category,
         coalesce(o.shipment_country_name, '(Blank)') AS country, l.quantity, l.quantity * l.list_price AS gross
  FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id) = 1) o, unnest(o.lines) AS t(l)
  WHERE o.order_date <= DATE '$as_of' AND o.state IN ('done', 'processing') AND l.line_type = 'sale'
    AND NOT lower(l.product_code) LIKE '%ship%'
),
now AS (
  SELECT month, channel_name, product_category, country, count(DISTINCT id) AS orders, count(DISTINCT customer_id) AS customers,
         coalesce(sum(quantity), 0) AS units, coalesce(sum(gross), 0) AS gross_sales
  FROM sold WHERE month >= date_trunc('month', DATE '$period_start')
  GROUP BY month, CUBE (channel_name, product_category, country)
),
before AS (
  SELECT (month + INTERVAL 1 YEAR)::DATE AS month, channel_name, product_category, country, sum(gross) AS gross
  FROM sold
  WHERE month + INTERVAL 1 YEAR < date_trunc('month', DATE '$as_of')
     OR (month + INTERVAL 1 YEAR = date_trunc('month', DATE '$as_of') AND day(order_date) <= day(DATE '$as_of'))
  GROUP BY month, CUBE (channel_name, product_category, country)
)
SELECT n.month, n.channel_name, n.product_category, n.country, n.orders, n.customers, CAST(n.units AS DECIMAL(28,4)) AS units,
       CAST(n.gross_sales AS DECIMAL(38,8)) AS gross_sales, CAST(coalesce(b.gross, 0) AS DECIMAL(38,8)) AS last_year_sales
FROM now n LEFT JOIN before b
  ON b.month = n.month AND b.channel_name IS NOT DISTINCT FROM n.channel_name
  AND b.product_category IS NOT DISTINCT FROM n.product_category AND b.country IS NOT DISTINCT FROM n.country
