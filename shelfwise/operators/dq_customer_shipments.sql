-- Period shipments x moves x packages, numbered per shipment by move then package position.
WITH s AS (
  SELECT * FROM shipments
  WHERE CAST(timezone('UTC', create_date) AS DATE) BETWEEN DATE '$period_start' AND DATE '$as_of'
),
m AS (
  SELECT s.*, mv.p AS move_position, mv.x AS mx
  FROM s LEFT JOIN LATERAL (SELECT generate_subscripts(s.moves, 1) AS p, unnest(s.moves) AS x) mv ON true
),
r AS (
  SELECT m.*, pk.p AS package_position, pk.x AS px
  FROM m LEFT JOIN LATERAL (SELECT generate_subscripts(m.packages, 1) AS p, unnest(m.packages) AS x) pk ON true
),
n AS (
  SELECT id AS shipment_id, number, state, carrier, tracking_number, CAST(move_position AS INTEGER) AS move_position,
         CAST(package_position AS INTEGER) AS package_position, mx.product_code, mx.quantity,
         px.box_weight_lbs,
         CAST(row_number() OVER (PARTITION BY id ORDER BY move_position NULLS LAST, package_position NULLS LAST)
              AS INTEGER) AS idx
  FROM r
)
SELECT *, CAST(CASE WHEN shipment_id IS NULL THEN 0 WHEN idx = 1 THEN 1 END AS INTEGER) AS marker FROM n
