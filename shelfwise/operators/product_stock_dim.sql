-- Non-shipping products with mean cost and list price (half away from zero, 8 places) and their
-- largest active fixed-quantity or percentage cutback in units.
WITH a AS (SELECT product_id, sum(quantity_available) AS available FROM inventory_current GROUP BY 1),
p AS (SELECT * FROM products WHERE NOT contains(lower(code), 'ship')),
c AS (
  SELECT p.id, sum(x.cost) AS s, count(x.cost) AS n
  FROM p, unnest(p.costs) AS t(x) GROUP BY 1
),
l AS (
  SELECT p.id, sum(x.list_price) AS s, count(x.list_price) AS n
  FROM p, unnest(p.list_prices) AS t(x) GROUP BY 1
),
k AS (
  SELECT p.id,
         max(round(CASE WHEN x.inventory_level_cutback_type = 'percentage'
                        THEN x.inventory_level_cutback_value * coalesce(a.available, 0)
                        ELSE x.inventory_level_cutback_value END, 4)) AS m
  FROM p, unnest(p.listings) AS t(x) LEFT JOIN a ON a.product_id = p.id
  WHERE x.state = 'active' AND x.inventory_level_cutback_type IN ('fixed_quantity', 'percentage')
  GROUP BY 1
)
SELECT p.id, p.code, p.variant_name, p.category_name, p.active,
  CASE WHEN c.n > 0 THEN CAST(sign(c.s) * ((abs(CAST(c.s * 100000000 AS HUGEINT)) * 2 + c.n) // (2 * c.n)) AS DECIMAL(38,0))
                         * CAST(0.00000001 AS DECIMAL(9,8)) END AS avg_cost,
  CASE WHEN l.n > 0 THEN CAST(sign(l.s) * ((abs(CAST(l.s * 100000000 AS HUGEINT)) * 2 + l.n) // (2 * l.n)) AS DECIMAL(38,0))
                         * CAST(0.00000001 AS DECIMAL(9,8)) END AS avg_list_price,
  CAST(coalesce(k.m, 0) AS DECIMAL(28,4)) AS max_cutback
FROM p LEFT JOIN c ON c.id = p.id LEFT JOIN l ON l.id = p.id LEFT JOIN k ON k.id = p.id
