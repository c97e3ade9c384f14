-- Distinct retail order moves per picker in the last six months, with the UTC hour of the pick.
SELECT DISTINCT s.picker AS worker, s.id AS shipment_id, m.order_id,
       CAST(hour(timezone('UTC', s.picked_at)) AS INTEGER) AS event_hour,
       CAST(DATE '$as_of' AS TIMESTAMP) + to_hours(hour(timezone('UTC', s.picked_at))) AS slot
FROM shipments s, unnest(s.moves) AS t(m)
WHERE s.state <> 'cancel' AND s.picking_status = 'done'
  AND s.picker IS NOT NULL AND s.picker <> 'Cron Trigger'
  AND CAST(timezone('UTC', s.picked_at) AS DATE) BETWEEN DATE '$as_of_minus_6m' AND DATE '$as_of'
  AND m.order_channel_name IS NOT NULL
  AND m.order_channel_name NOT LIKE '%Wholesale%'
  AND m.order_channel_name NOT IN ('EDI', 'Shopify GS Retailer', 'SPS Commerce')
  AND m.order_id IN (SELECT so.id FROM sales_orders so, unnest(so.lines) AS u(l) WHERE l.line_type = 'sale')
