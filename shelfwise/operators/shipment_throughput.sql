-- Per non-cancelled period shipment, order and channel of its outgoing moves: units and milestones.
SELECT s.id AS shipment_id, s.number, s.state, x.order_id, x.order_channel_name AS channel_name,
       CAST(sum(x.quantity) AS DECIMAL(28,4)) AS units, CAST(sum(x.unit_price) AS DECIMAL(28,4)) AS unit_price_sum,
       s.picker, s.packer, s.shipper, CAST(timezone('UTC', s.create_date) AS DATE) AS created_on, CAST(timezone('UTC', s.picked_at) AS DATE) AS picked_on,
       CAST(timezone('UTC', s.packed_at) AS DATE) AS packed_on, CAST(timezone('UTC', s.shipped_at) AS DATE) AS shipped_on,
       CAST(TIMESTAMPTZ '$as_of_instant+00' AS TIMESTAMPTZ) AS refreshed_at
FROM shipments s, unnest(s.moves) AS t(x)
WHERE s.state <> 'cancel' AND CAST(timezone('UTC', s.create_date) AS DATE) BETWEEN DATE '$period_start' AND DATE '$as_of'
  AND x.move_type = 'outgoing'
GROUP BY s.id, s.number, s.state, x.order_id, x.order_channel_name, s.picker, s.packer, s.shipper, s.create_date,
         s.picked_at, s.packed_at, s.shipped_at
