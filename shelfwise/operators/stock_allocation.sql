-- Available stock shared out among waiting shipments, urgent ones first.
WITH wanted AS (
  SELECT s.id AS shipment_id, s.priority, s.planned_date, m.product_code, CAST(sum(m.quantity) AS DECIMAL(28,4)) AS units
  FROM shipments s, unnest(s.moves) AS t(m)
  WHERE s.state = 'waiting' AND s.planned_date BETWEEN DATE '$period_start' AND DATE '$as_of'
    AND m.move_type = 'picking' AND m.state = 'draft' AND m.product_code IS NOT NULL AND m.quantity > 0
  GROUP BY ALL
),
turns AS (
  SELECT *, coalesce(sum(units) OVER (PARTITION BY product_code
      ORDER BY CASE priority WHEN '2' THEN 0 WHEN '1' THEN 1 WHEN '0' THEN 2 ELSE 3 END, planned_date, shipment_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken,
    greatest(coalesce((SELECT sum(quantity_available) FROM inventory_current c WHERE c.product_code = wanted.product_code), 0), 0) AS stock
  FROM wanted
),
given AS (SELECT shipment_id, product_code, units, CAST(least(units, greatest(stock - taken, 0)) AS DECIMAL(28,4)) AS allocated FROM turns)
SELECT *, units - allocated AS short, bool_and(units = allocated) OVER (PARTITION BY shipment_id) AS ships_complete FROM given
