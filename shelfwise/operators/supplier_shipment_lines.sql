-- Inbound moves from suppliers for shipments created in the period or undated.
SELECT s.id AS shipment_id, s.number, s.reference, s.supplier_name, s.state, s.create_date, s.planned_date,
       s.effective_date, s.warehouse_name, m.state AS move_state, m.order_number, m.order_line_id,
       m.product_code, m.quantity, m.unit_price, m.planned_date AS move_planned_date,
       m.effective_date AS move_effective_date, m.to_location_type
FROM supplier_shipments s, unnest(s.moves) AS t(m)
WHERE (CAST(s.create_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '$period_start' AND DATE '$as_of'
       OR s.create_date IS NULL)
  AND m.from_location_type = 'supplier'
