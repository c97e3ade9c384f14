-- Pairs of products in one order, and how much more often than by chance.
WITH held AS (
  SELECT DISTINCT o.id, regexp_replace(l.product_code, '^\s+|\s+$$', '', 'g') AS code
  FROM sales_orders o, unnest(o.lines) AS t(l)
  WHERE o.order_date BETWEEN DATE '$period_start' AND DATE '$as_of' AND o.state IN ('done', 'processing') AND l.line_type = 'sale'
    AND NOT lower(l.product_code) LIKE '%ship%' AND regexp_replace(l.product_code, '\s', '', 'g') <> ''
),
n AS (SELECT count(DISTINCT id) AS n FROM held),
one AS (SELECT code, count(*) AS orders FROM held GROUP BY 1),
two AS (SELECT a.code AS product_a, b.code AS product_b, count(*) AS orders_together FROM held a JOIN held b ON a.id = b.id AND a.code < b.code GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b, orders_together / a.orders AS confidence_a,
       orders_together / b.orders AS confidence_b, orders_together * n / (a.orders * b.orders) AS lift
FROM two JOIN one a ON a.code = product_a JOIN one b ON b.code = product_b, n
