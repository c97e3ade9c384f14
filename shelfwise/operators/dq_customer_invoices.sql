-- Period customer invoice lines with the named order's customer and channel, numbered per invoice.
WITH o AS (SELECT DISTINCT ON (id) id, customer_id, channel_name FROM sales_orders),
r AS (
  SELECT i.id AS invoice_id, i.invoice_number, i.invoice_date, i.state, x.id AS line_id, x.product_code, x.amount,
         o.customer_id, o.channel_name,
         CAST(row_number() OVER (PARTITION BY i.id ORDER BY x.id NULLS LAST) AS INTEGER) AS idx
  FROM account_invoices i LEFT JOIN LATERAL (SELECT unnest(i.lines) AS x) ON true
  LEFT JOIN o ON o.id = x.sale_order_id
  WHERE i.invoice_type = 'out' AND i.invoice_date BETWEEN DATE '$period_start' AND DATE '$as_of'
)
SELECT *, CAST(CASE WHEN invoice_number IS NULL OR invoice_number = '' THEN 0 WHEN idx = 1 THEN 1 END AS INTEGER)
          AS marker
FROM r
