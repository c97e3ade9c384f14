-- Mean supplier lead time per active product, rounded half away from zero.
WITH samples AS (
  SELECT p.id AS prod_id, p.code AS product_code,
         date_diff('day', o.purchase_date, s.effective_date) AS d_po,
         date_diff('day', CAST(s.create_date AT TIME ZONE 'UTC' AS DATE), s.effective_date) AS d_ss
  FROM supplier_shipments s, unnest(s.moves) AS t(m)
  JOIN (SELECT o.purchase_date, l.id AS line_id, l.product_code
        FROM purchase_orders o, unnest(o.lines) AS u(l) WHERE o.state <> 'cancel') o
    ON o.line_id = m.order_line_id
  JOIN products p ON p.code = o.product_code AND p.active
  WHERE s.state <> 'cancel' AND s.effective_date IS NOT NULL
),
g AS (
  SELECT prod_id, product_code, CAST(sum(d_po) AS HUGEINT) AS s_po, count(d_po) AS n_po,
         CAST(sum(d_ss) AS HUGEINT) AS s_ss, count(d_ss) AS n_ss
  FROM samples GROUP BY 1, 2
)
SELECT prod_id, product_code,
  CASE WHEN n_po > 0 THEN sign(s_po) * ((abs(s_po) * 200 + n_po) // (2 * n_po)) / 100.0 END AS avg_lead_time,
  CASE WHEN n_po > 0 THEN sign(s_po) * ((abs(s_po) * 200 + n_po) // (2 * n_po)) / 100.0 END AS lead_time_po_purchase,
  CASE WHEN n_ss > 0 THEN sign(s_ss) * ((abs(s_ss) * 200 + n_ss) // (2 * n_ss)) / 100.0 END AS lead_time_ss_create
FROM g
