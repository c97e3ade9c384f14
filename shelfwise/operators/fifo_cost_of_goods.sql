-- Cost on receipt of the goods in each shipment, first in first out.
WITH received AS (
  SELECT m.product_code, s.effective_date AS day, m.quantity, m.cost_price FROM supplier_shipments s, unnest(s.moves) AS t(m)
  WHERE s.state = 'done' AND s.effective_date <= DATE '$as_of' AND m.from_location_type = 'supplier' AND m.to_location_type = 'storage' AND m.order_id IS NOT NULL
  UNION ALL
  SELECT m.product_code, o.effective_date, m.quantity, m.cost_price FROM manufacturing_orders o, unnest(o.moves) AS t(m)
  WHERE o.state = 'done' AND o.effective_date <= DATE '$as_of' AND m.from_location_type = 'production' AND m.to_location_type = 'storage'
),
layers AS (
  SELECT product_code, day, sum(quantity) AS units,
         CAST(sum(quantity * cost_price) AS DOUBLE) / CAST(sum(quantity) FILTER (cost_price IS NOT NULL) AS DOUBLE) AS unit_cost
  FROM received WHERE product_code IS NOT NULL AND quantity > 0 GROUP BY 1, 2
),
placed AS (SELECT *, sum(units) OVER (PARTITION BY product_code ORDER BY day) AS upto FROM layers),
issued AS (
  SELECT s.id AS shipment_id, m.product_code, s.shipped_at, CAST(sum(m.quantity) AS DECIMAL(28,4)) AS units,
         CAST(coalesce(sum(m.quantity * m.unit_price), 0) AS DECIMAL(38,8)) AS revenue
  FROM shipments s, unnest(s.moves) AS t(m)
  WHERE s.state = 'done' AND CAST(s.shipped_at AS DATE) <= DATE '$as_of' AND m.move_type = 'outgoing' AND m.product_code IS NOT NULL AND m.quantity > 0
  GROUP BY ALL
),
taken AS (SELECT *, sum(units) OVER (PARTITION BY product_code ORDER BY shipped_at, shipment_id) AS upto FROM issued)
SELECT t.shipment_id, t.product_code, t.shipped_at, t.units, t.revenue,
       coalesce(sum(CAST(least(t.upto, p.upto) - greatest(t.upto - t.units, p.upto - p.units) AS DOUBLE) * p.unit_cost) FILTER (p.units > 0), 0) AS cost,
       CAST(t.units - coalesce(sum(least(t.upto, p.upto) - greatest(t.upto - t.units, p.upto - p.units)) FILTER (p.units > 0), 0) AS DECIMAL(28,4)) AS uncosted_units
FROM taken t LEFT JOIN placed p ON p.product_code = t.product_code AND p.unit_cost IS NOT NULL AND p.upto - p.units < t.upto AND p.upto > t.upto - t.units
GROUP BY 1, 2, 3, 4, 5
