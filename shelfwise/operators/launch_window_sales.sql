-- Live period sales of each product in the days after its launch, launch cohorts ranked newest first.
WITH p AS (
  SELECT id AS product_id, code AS product_code, CAST(timezone('UTC', create_date) AS DATE) AS launch_date
  FROM products
  WHERE NOT contains(lower(code), 'ship') AND NOT contains(lower(code), 'service')
),
o AS (SELECT DISTINCT ON (id) * FROM sales_orders WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'),
l AS (
  SELECT o.order_date, x.line_type, x.product_code, x.quantity AS q, x.list_price AS lp, x.unit_price AS up,
         x.cost_price_cpny_ccy_cache AS cost, x.untaxed_amount_cpny_ccy_cache AS untaxed
  FROM o, unnest(o.lines) AS t(x) WHERE o.state IN ('done', 'processing')
),
g AS (
  SELECT p.product_id,
    coalesce(sum(CASE WHEN l.line_type = 'sale' AND l.q >= 0 THEN l.q END), 0) AS gross_units,
    coalesce(sum(CASE WHEN l.line_type = 'sale' AND l.q >= 0 AND l.lp <> 0 THEN l.q * l.lp END), 0) AS gross_sales,
    coalesce(sum(CASE WHEN l.line_type = 'sale' AND l.q >= 0 THEN l.cost END), 0) AS cost,
    coalesce(sum(CASE WHEN l.line_type = 'return' AND l.q < 0 THEN abs(l.q) END), 0) AS returned_units,
    abs(coalesce(sum(CASE WHEN l.line_type = 'return' AND l.q < 0 THEN l.untaxed END), 0)) AS returns,
    coalesce(sum(CASE WHEN l.line_type = 'sale' AND l.q >= 0 AND l.lp <> 0 AND l.lp > l.up THEN (l.lp - l.up) * l.q END), 0) AS discount
  FROM p JOIN l ON l.product_code = p.product_code
   AND l.order_date BETWEEN p.launch_date AND p.launch_date + INTERVAL 90 DAY
  GROUP BY p.product_id
),
r AS (SELECT launch_date, CAST(dense_rank() OVER (ORDER BY launch_date DESC) AS INTEGER) AS launch_rank
      FROM (SELECT DISTINCT launch_date FROM p))
SELECT p.product_id, p.product_code, p.launch_date, r.launch_rank,
  CAST(coalesce(g.gross_units, 0) AS DECIMAL(28,4)) AS gross_units,
  CAST(coalesce(g.gross_sales, 0) AS DECIMAL(28,4)) AS gross_sales,
  CAST(coalesce(g.cost, 0) AS DECIMAL(28,4)) AS cost,
  CAST(coalesce(g.returned_units, 0) AS DECIMAL(28,4)) AS returned_units,
  CAST(coalesce(g.returns, 0) AS DECIMAL(28,4)) AS returns,
  CAST(coalesce(g.discount, 0) AS DECIMAL(28,4)) AS discount,
  CAST(coalesce(g.gross_units, 0) - coalesce(g.returned_units, 0) AS DECIMAL(28,4)) AS net_units,
  CAST(coalesce(g.gross_sales, 0) - coalesce(g.returns, 0) - coalesce(g.discount, 0) AS DECIMAL(28,4)) AS net_value,
  CAST(coalesce(g.gross_sales, 0) - coalesce(g.cost, 0) AS DECIMAL(28,4)) AS gross_margin,
  CAST(coalesce(g.gross_sales, 0) - coalesce(g.returns, 0) - coalesce(g.discount, 0) - coalesce(g.cost, 0)
       AS DECIMAL(28,4)) AS net_margin
FROM p LEFT JOIN g ON g.product_id = p.product_id LEFT JOIN r ON r.launch_date = p.launch_date
