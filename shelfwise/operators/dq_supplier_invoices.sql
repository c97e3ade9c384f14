-- Period vendor invoice lines with the supplier of the owning purchase order, numbered per invoice.
WITH pl AS (
  SELECT x.id AS line_id, o.supplier_name FROM purchase_orders o, unnest(o.lines) AS t(x) WHERE x.id IS NOT NULL
),
r AS (
  SELECT i.id AS invoice_id, i.invoice_number, i.invoice_date, i.state, i.contact_name, x.id AS line_id,
         x.product_code, x.amount, pl.supplier_name,
         CAST(row_number() OVER (PARTITION BY i.id ORDER BY x.id NULLS LAST) AS INTEGER) AS idx
  FROM account_invoices i LEFT JOIN LATERAL (SELECT unnest(i.lines) AS x) ON true
  LEFT JOIN pl ON pl.line_id = x.purchase_line_id
  WHERE i.invoice_type = 'in' AND i.invoice_date BETWEEN DATE '$period_start' AND DATE '$as_of'
)
SELECT *, CAST(CASE WHEN invoice_number IS NULL THEN 0 WHEN idx = 1 THEN 1 END AS INTEGER) AS marker FROM r
