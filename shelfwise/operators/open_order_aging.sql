-- Open-order age and 15/30/60/90-day buckets per period order.
WITH orders AS (
  SELECT id, order_id, state, order_date, date_diff('day', order_date, DATE '$as_of') AS age
  FROM sales_orders
  WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
b AS (
  SELECT *, greatest(age, 1) - 1 AS a1 FROM orders
)
SELECT id AS order_id, state, order_date,
  CAST(CASE WHEN state = 'processing' THEN age END AS INTEGER) AS order_age_days,
  CASE WHEN state IS NOT NULL AND state <> 'processing' THEN NULL WHEN age >= 120 THEN '120+'
       ELSE CAST(floor(a1 / 15) * 15 + 1 AS BIGINT) || '-' || CAST((floor(a1 / 15) + 1) * 15 AS BIGINT) END AS days_15,
  CASE WHEN state IS NOT NULL AND state <> 'processing' THEN NULL WHEN age >= 180 THEN '180+'
       ELSE CAST(floor(a1 / 30) * 30 + 1 AS BIGINT) || '-' || CAST((floor(a1 / 30) + 1) * 30 AS BIGINT) END AS days_30,
  CASE WHEN state IS NOT NULL AND state <> 'processing' THEN NULL WHEN age >= 240 THEN '240+'
       ELSE CAST(floor(a1 / 60) * 60 + 1 AS BIGINT) || '-' || CAST((floor(a1 / 60) + 1) * 60 AS BIGINT) END AS days_60,
  CASE WHEN state IS NOT NULL AND state <> 'processing' THEN NULL WHEN age >= 360 THEN '360+'
       ELSE CAST(floor(a1 / 90) * 90 + 1 AS BIGINT) || '-' || CAST((floor(a1 / 90) + 1) * 90 AS BIGINT) END AS days_90,
  CAST(CASE WHEN age >= 120 THEN 8 ELSE floor(a1 / 15) END AS INTEGER) AS sort_15,
  CAST(CASE WHEN age >= 180 THEN 6 ELSE floor(a1 / 30) END AS INTEGER) AS sort_30,
  CAST(CASE WHEN age >= 240 THEN 4 ELSE floor(a1 / 60) END AS INTEGER) AS sort_60,
  CAST(CASE WHEN age >= 360 THEN 4 ELSE floor(a1 / 90) END AS INTEGER) AS sort_90
FROM b
