-- Net done units into minus out of warehouses over the 30 days ending at the latest movement.
WITH moves AS (
  SELECT * FROM inventory_moves WHERE state = 'done' AND effective_date <= DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
legs AS (
  SELECT product_id, effective_date, quantity_in_default_uom AS units FROM moves
  WHERE to_warehouse IS NOT NULL AND (from_warehouse IS NULL OR from_warehouse <> to_warehouse)
  UNION ALL
  SELECT product_id, effective_date, -quantity_in_default_uom FROM moves
  WHERE from_warehouse IS NOT NULL AND (to_warehouse IS NULL OR from_warehouse <> to_warehouse)
),
m AS (SELECT max(effective_date) AS latest FROM legs)
SELECT product_id, CAST(sum(units) AS DECIMAL(28,4)) AS quantity_on_hand
FROM legs, m WHERE effective_date BETWEEN latest - INTERVAL 30 DAY AND latest
GROUP BY 1
