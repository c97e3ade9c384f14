-- Distinct channel id and name pairs over all shipment moves.
SELECT DISTINCT m.order_channel_id, m.order_channel_name
FROM shipments s, unnest(s.moves) AS t(m)
WHERE m.order_channel_id IS NOT NULL
