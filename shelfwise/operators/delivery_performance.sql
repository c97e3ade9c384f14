-- Per non-cancelled period shipment, order and channel: outgoing units and delivery timing.
WITH s AS (
  SELECT * FROM shipments
  WHERE state <> 'cancel' AND CAST(timezone('UTC', create_date) AS DATE) BETWEEN DATE '$period_start' AND DATE '$as_of'
),
m AS (
  SELECT s.id, s.number, s.shipped_at, s.delivered_at, s.override_weight_lbs, s.product_weight_lbs, s.box_weight_lbs,
         x.order_id, x.order_channel_name AS channel_name, x.quantity
  FROM s LEFT JOIN LATERAL (SELECT unnest(list_filter(s.moves, lambda v: v.move_type = 'outgoing')) AS x) ON true
),
g AS (
  SELECT id, number, shipped_at, delivered_at, override_weight_lbs, product_weight_lbs, box_weight_lbs, order_id,
         channel_name, CAST(sum(quantity) AS DECIMAL(28,4)) AS units,
         abs(epoch_us(delivered_at) - epoch_us(shipped_at)) AS us
  FROM m GROUP BY ALL
)
SELECT id AS shipment_id, number, order_id, channel_name, units,
       CAST(coalesce(us // 1000000, 0) AS BIGINT) AS delivery_seconds,
       CAST(coalesce(us // 60000000, 0) AS BIGINT) AS delivery_minutes,
       CAST(us // 3600000000 AS BIGINT) AS delivery_hours,
       CASE WHEN delivered_at IS NULL THEN NULL WHEN shipped_at IS NULL THEN 'Above 60 Hours'
            WHEN us // 3600000000 <= 12 THEN '0-12 Hours' WHEN us // 3600000000 <= 24 THEN '13-24 Hours'
            WHEN us // 3600000000 <= 36 THEN '25-36 Hours' WHEN us // 3600000000 <= 48 THEN '37-48 Hours'
            WHEN us // 3600000000 <= 60 THEN '49-60 Hours' ELSE 'Above 60 Hours' END AS hour_bin,
       CAST(DATE '$as_of' - CAST(timezone('UTC', shipped_at) AS DATE) AS INTEGER) AS days_since_shipped,
       CAST(coalesce(override_weight_lbs, product_weight_lbs + box_weight_lbs) AS DOUBLE) AS weight
FROM g
