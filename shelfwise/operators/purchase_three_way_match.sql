-- Purchase lines against their receipts and vendor invoices.
WITH lines AS (
  SELECT o.id AS po_id, o.number AS po_number, o.supplier_name, l.* FROM purchase_orders o, unnest(o.lines) AS t(l)
  WHERE o.purchase_date BETWEEN DATE '$period_start' AND DATE '$as_of' AND o.state <> 'cancel' AND l.line_type = 'purchase'
),
bills AS (
  SELECT l.* FROM account_invoices i, unnest(i.lines) AS t(l) WHERE i.invoice_type = 'in' AND i.state <> 'cancel'
),
sums AS (
  SELECT *,
    CAST(coalesce((SELECT sum(m.quantity) FROM supplier_shipments s, unnest(s.moves) AS t(m)
                   WHERE s.state = 'done' AND m.from_location_type = 'supplier' AND m.to_location_type = 'storage'
                     AND m.order_line_id = lines.id), 0) AS DECIMAL(28,4)) AS received,
    (SELECT count(*) FROM bills WHERE purchase_line_id = lines.id) AS n_bills,
    CAST(coalesce((SELECT sum(quantity) FROM bills WHERE purchase_line_id = lines.id), 0) AS DECIMAL(28,4)) AS billed,
    CAST(coalesce((SELECT sum(amount) FROM bills WHERE purchase_line_id = lines.id), 0) AS DECIMAL(28,4)) AS billed_amount
  FROM lines
),
priced AS (SELECT *, CAST(billed_amount - CAST(billed AS DECIMAL(18,4)) * unit_price AS DECIMAL(28,4)) AS price_variance FROM sums)
SELECT po_id, po_number, id AS line_id, supplier_name, product_code, quantity AS ordered, unit_price, received, billed,
       billed_amount, price_variance,
       CASE WHEN n_bills = 0 THEN 'unbilled' WHEN billed > received THEN 'overbilled'
            WHEN price_variance NOT BETWEEN -0.01 AND 0.01 THEN 'price differs'
            WHEN billed < received THEN 'underbilled' ELSE 'matched' END AS match_status
FROM priced
