-- Outgoing moves of customer shipments created (UTC day) in the period, any shipment state.
SELECT s.id AS shipment_id, s.number, s.state, s.create_date, s.shipped_at, s.delivered_at,
       s.customer_id, s.customer_name, s.warehouse, m.state AS move_state, m.order_id, m.order_number,
       m.order_line_id, m.product_code, m.quantity, m.unit_price
FROM shipments s, unnest(s.moves) AS t(m)
WHERE CAST(timezone('UTC', s.create_date) AS DATE) BETWEEN DATE '$period_start' AND DATE '$as_of'
  AND m.move_type = 'outgoing'
