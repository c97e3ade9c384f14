-- Period inbound shipment moves numbered per shipment; an id of 0 is the missing key.
WITH s AS (
  SELECT * FROM supplier_shipments
  WHERE CAST(timezone('UTC', create_date) AS DATE) BETWEEN DATE '$period_start' AND DATE '$as_of'
),
r AS (
  SELECT s.id AS shipment_id, s.number, s.state, s.carrier, s.carrier_service, s.tracking_number,
         CAST(mv.p AS INTEGER) AS move_position, mv.x.product_code, mv.x.quantity, mv.x.weight
  FROM s LEFT JOIN LATERAL (SELECT generate_subscripts(s.moves, 1) AS p, unnest(s.moves) AS x) mv ON true
),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY shipment_id ORDER BY move_position) AS INTEGER) AS idx FROM r)
SELECT *, CAST(CASE WHEN shipment_id = 0 THEN 0 WHEN idx = 1 THEN 1 END AS INTEGER) AS marker FROM n
