-- Each period purchase line paired with each supplier-to-storage receipt of the same code.
WITH pl AS (
  SELECT o.number AS po_number, o.purchase_date, o.requested_shipping_date, l.product_code, l.quantity AS po_quantity
  FROM purchase_orders o, unnest(o.lines) AS t(l)
  WHERE o.purchase_date BETWEEN DATE '$period_start' AND DATE '$as_of'
),
rm AS (
  SELECT s.id AS ss_id, s.supplier_name, s.effective_date AS ss_effective_date, m.product_code,
         m.state AS state_mov, m.quantity AS ss_quantity
  FROM supplier_shipments s, unnest(s.moves) AS t(m)
  WHERE m.from_location_type = 'supplier' AND m.to_location_type = 'storage' AND m.quantity IS NOT NULL
)
SELECT DISTINCT pl.po_number, rm.ss_id, rm.supplier_name, pl.product_code, pl.purchase_date,
       pl.requested_shipping_date, pl.po_quantity, rm.ss_effective_date, rm.state_mov, rm.ss_quantity
FROM pl JOIN rm ON rm.product_code = pl.product_code
