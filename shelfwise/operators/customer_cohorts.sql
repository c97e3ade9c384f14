-- Customers by month of first purchase, their purchases in each later month.
WITH bought AS (
  SELECT o.customer_id, date_trunc('month', o.order_date)::DATE AS month, l.quantity * l.list_price AS gross
  FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id) = 1) o, unnest(o.lines) AS t(l)
  WHERE o.order_date <= DATE '$as_of' AND o.state IN ('done', 'processing') AND l.line_type = 'sale'
    AND NOT lower(l.product_code) LIKE '%ship%' AND o.customer_id IS NOT NULL
),
joined AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS customers FROM joined GROUP BY 1),
grid AS (
  SELECT cohort_month, customers, CAST(k AS INTEGER) AS months_since
  FROM sizes, LATERAL (SELECT unnest(range(0, date_diff('month', cohort_month, DATE '$as_of') + 1)) AS k)
)
SELECT g.cohort_month, g.months_since, g.customers, count(DISTINCT b.customer_id) AS active_customers,
       CAST(coalesce(sum(b.gross), 0) AS DECIMAL(28,4)) AS gross_sales,
       count(DISTINCT b.customer_id) / g.customers AS retention
FROM grid g
LEFT JOIN (SELECT * FROM bought JOIN joined USING (customer_id)) b
  ON b.cohort_month = g.cohort_month AND date_diff('month', b.cohort_month, b.month) = g.months_since
GROUP BY 1, 2, 3
