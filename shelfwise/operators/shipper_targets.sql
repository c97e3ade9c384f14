-- Hours, days, units and shipments of each shipper in three months of retail orders. A day lasts from its
-- first event to its last, in local time.
SELECT shipper, CAST(round(sum(hours), 2) AS DOUBLE) AS total_hours_worked, count(*) AS days_worked,
       CAST(sum(units) AS DECIMAL(28,4)) AS total_quantity, CAST(sum(shipped) AS BIGINT) AS total_shipment_count
FROM (
  SELECT s.shipper, epoch_us(max(c.at) - min(c.at)) / 3600000000.0 AS hours, sum(m.quantity) AS units, count(DISTINCT s.id) AS shipped
  FROM shipments s, LATERAL (SELECT timezone('America/Chicago', s.shipped_at) AS at) c, unnest(s.moves) AS t(m)
  WHERE s.state = 'done' AND s.shipper <> 'Cron Trigger'
    AND CAST(c.at AS DATE) BETWEEN DATE '$as_of_minus_3m' AND DATE '$as_of'
    AND m.order_id IS NOT NULL AND m.order_channel_name NOT LIKE '%Wholesale%'
    AND m.order_channel_name NOT IN ('EDI', 'Shopify GS Retailer', 'SPS Commerce')
  GROUP BY s.shipper, CAST(c.at AS DATE)
)
GROUP BY shipper
