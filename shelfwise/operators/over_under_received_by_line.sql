-- Ordered against received units per period purchase line, matched on the line link.
WITH pl AS (
  SELECT o.id AS po_id, o.number AS po_number, l.id AS line_id, l.product_code, l.quantity AS ordered
  FROM purchase_orders o, unnest(o.lines) AS t(l)
  WHERE o.purchase_date BETWEEN DATE '$period_start' AND DATE '$as_of'
),
r AS (
  SELECT m.order_line_id, sum(m.quantity) AS received
  FROM supplier_shipments s, unnest(s.moves) AS t(m)
  WHERE m.from_location_type = 'supplier' AND m.to_location_type = 'storage' GROUP BY 1
)
SELECT pl.po_id, pl.po_number, pl.line_id, pl.product_code, pl.ordered,
       CAST(coalesce(r.received, 0) AS DECIMAL(28,4)) AS received,
       CAST(coalesce(r.received, 0) - pl.ordered AS DECIMAL(28,4)) AS variance
FROM pl LEFT JOIN r ON r.order_line_id = pl.line_id
