-- Units per shipment and matching active product on assigned picking moves of period shipments.
WITH m AS (
  SELECT s.id, s.number, s.state, s.priority, s.shipment_address_line1, s.shipment_address_city,
         s.shipment_region_name, s.shipment_country_name, x.product_code, x.quantity
  FROM shipments s, unnest(s.moves) AS t(x)
  WHERE s.state IN ('assigned', 'waiting') AND s.planned_date BETWEEN DATE '$period_start' AND DATE '$as_of'
    AND x.move_type = 'picking' AND x.state = 'assigned'
)
SELECT m.id AS shipment_id, m.number, m.state, p.id AS product_id, m.product_code,
       CAST(sum(m.quantity) AS DECIMAL(28,4)) AS units,
       m.shipment_address_line1 || ', ' || m.shipment_address_city || ', ' || m.shipment_region_name || ', '
         || m.shipment_country_name AS address,
       CASE m.priority WHEN '0' THEN 'Low' WHEN '1' THEN 'Normal' WHEN '2' THEN 'High' END AS priority_label
FROM m JOIN products p ON p.code = m.product_code AND p.active
GROUP BY m.id, m.number, m.state, p.id, m.product_code, m.shipment_address_line1, m.shipment_address_city,
         m.shipment_region_name, m.shipment_country_name, m.priority
