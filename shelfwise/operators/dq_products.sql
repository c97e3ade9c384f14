-- Products x costs rounded to cents, numbered per product by cost.
WITH r AS (
  SELECT p.id, p.code, p.variant_name, p.category_root_name, p.active, p.sellable, p.purchasable,
         CAST(round(c.x.cost, 2) AS DECIMAL(18,2)) AS cost, c.x.cost AS raw
  FROM products p LEFT JOIN LATERAL (SELECT unnest(p.costs) AS x) c ON true
),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY raw NULLS LAST) AS INTEGER) AS idx FROM r)
SELECT id, code, variant_name, category_root_name, active, sellable, purchasable, cost, idx,
       CAST(CASE WHEN id IS NULL THEN 0 WHEN idx = 1 THEN 1 END AS INTEGER) AS marker
FROM n
