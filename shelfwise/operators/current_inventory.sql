-- Snapshot stock with pending draft inbound and outbound units per (product id, code).
WITH moves AS (
  SELECT * FROM inventory_moves WHERE state = 'draft' QUALIFY row_number() OVER (PARTITION BY id) = 1
),
stacked AS (
  SELECT product_id, product_code, coalesce(quantity_on_hand, 0) AS on_hand,
         coalesce(quantity_available, 0) AS available, NULL AS inbound, NULL AS outbound
  FROM inventory_current
  UNION ALL
  SELECT product_id, product_code, 0, 0,
         CASE WHEN shipment_type IN ('stock.shipment.in', 'stock.shipment.internal')
                   AND from_location_type IN ('supplier', 'storage') THEN quantity END,
         CASE WHEN shipment_type = 'stock.shipment.out' AND to_location_type = 'storage'
                   AND from_location_type IN ('view', 'storage') THEN quantity END
  FROM moves
)
SELECT product_id, product_code,
       CAST(coalesce(sum(on_hand), 0) AS DECIMAL(28,4)) AS quantity_on_hand,
       CAST(coalesce(sum(available), 0) AS DECIMAL(28,4)) AS quantity_available,
       CAST(coalesce(sum(inbound), 0) AS DECIMAL(28,4)) AS quantity_inbound,
       CAST(coalesce(sum(outbound), 0) AS DECIMAL(28,4)) AS quantity_outbound
FROM stacked GROUP BY 1, 2
