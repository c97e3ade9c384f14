-- Received units per shipment, purchase line, product and move state, with the live order's date.
WITH g AS (
  SELECT s.id AS shipment_id, s.number, m.order_line_id, m.product_code, m.state AS move_state,
         CAST(sum(m.quantity) AS DECIMAL(28,4)) AS units
  FROM supplier_shipments s, unnest(s.moves) AS t(m)
  WHERE CAST(s.create_date AT TIME ZONE 'UTC' AS DATE) >= DATE '$month_start_minus_2y'
    AND m.order_line_id IS NOT NULL
  GROUP BY ALL
),
pl AS (
  SELECT l.id AS line_id, o.id AS po_id, o.purchase_date
  FROM purchase_orders o, unnest(o.lines) AS t(l) WHERE o.state <> 'cancel'
)
SELECT DISTINCT g.shipment_id, g.number, g.order_line_id, g.product_code, g.move_state, g.units,
       pl.po_id, pl.purchase_date
FROM g LEFT JOIN pl ON pl.line_id = g.order_line_id
