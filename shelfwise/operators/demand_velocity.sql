-- Average daily and weekly demand per code since the first of this month a year ago.
WITH orders AS (
  SELECT * FROM sales_orders WHERE order_date >= DATE '$month_start_minus_1y'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
g AS (
  SELECT l.product_code, CAST(sum(l.quantity) AS DECIMAL(28,4)) AS total_qty_sold,
         min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
  FROM orders o, unnest(o.lines) AS t(l) GROUP BY 1
)
SELECT product_code, total_qty_sold, first_order_date, last_order_date,
       CAST(date_diff('day', first_order_date, last_order_date) + 1 AS INTEGER) AS num_days,
       CAST(round(total_qty_sold / (date_diff('day', first_order_date, last_order_date) + 1)) AS DECIMAL(38,0)) AS avg_daily_demand,
       CAST(round(total_qty_sold * 7 / (date_diff('day', first_order_date, last_order_date) + 1)) AS DECIMAL(38,0)) AS weekly_demand
FROM g
