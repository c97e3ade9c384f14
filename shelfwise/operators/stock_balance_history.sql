-- Stock at each month's end, rolled back from the snapshot by later moves.
WITH done AS (
  SELECT * FROM inventory_moves WHERE state = 'done' AND effective_date <= DATE '$as_of' AND from_warehouse IS DISTINCT FROM to_warehouse
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
legs AS (
  SELECT product_id, to_warehouse AS warehouse_id, effective_date AS day, coalesce(quantity_in_default_uom, 0) AS received, 0 AS issued
  FROM done WHERE to_warehouse IS NOT NULL
  UNION ALL
  SELECT product_id, from_warehouse, effective_date, 0, coalesce(quantity_in_default_uom, 0) FROM done WHERE from_warehouse IS NOT NULL
),
every AS (
  SELECT product_id, warehouse_id, NULL::DATE AS day, 0 AS received, 0 AS issued, coalesce(quantity_on_hand, 0) AS stock FROM inventory_current
  UNION ALL SELECT *, 0 FROM legs
),
ends AS (
  SELECT last_day(m)::DATE AS month_end
  FROM generate_series(date_trunc('month', DATE '$period_start')::TIMESTAMP, DATE '$as_of'::TIMESTAMP, INTERVAL 1 MONTH) AS s(m)
  WHERE last_day(m) BETWEEN DATE '$period_start' AND DATE '$as_of'
),
balances AS (
  SELECT product_id, warehouse_id, month_end,
         coalesce(sum(received) FILTER (date_trunc('month', day) = date_trunc('month', month_end)), 0) AS received,
         coalesce(sum(issued) FILTER (date_trunc('month', day) = date_trunc('month', month_end)), 0) AS issued,
         sum(stock) - coalesce(sum(received - issued) FILTER (day > month_end), 0) AS balance
  FROM every, ends GROUP BY 1, 2, 3
)
SELECT b.*, CAST(b.balance AS DOUBLE) * (SELECT CAST(sum(c.cost) AS DOUBLE) / nullif(count(c.cost), 0) FROM products p, unnest(p.costs) AS t(c) WHERE p.id = b.product_id) AS value
FROM balances b
