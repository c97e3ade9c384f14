-- Net units and legs per product and warehouse over done moves, each move id once.
WITH m AS (SELECT DISTINCT * FROM inventory_moves WHERE state = 'done'),
legs AS (
  SELECT product_id, to_warehouse AS warehouse_id, quantity_in_default_uom AS units FROM m
  WHERE to_warehouse IS NOT NULL AND (from_warehouse IS NULL OR from_warehouse <> to_warehouse)
  UNION ALL
  SELECT product_id, from_warehouse, -quantity_in_default_uom FROM m
  WHERE from_warehouse IS NOT NULL AND (to_warehouse IS NULL OR from_warehouse <> to_warehouse)
)
SELECT product_id, warehouse_id, CAST(sum(units) AS DECIMAL(28,4)) AS net_units, count(*) AS legs
FROM legs GROUP BY 1, 2
