-- Attribute rows of code-deduplicated products with each name's slot by global alphabetical rank.
WITH r AS (
  SELECT p.id, regexp_replace(p.code, '^\s+|\s+$$', '', 'g') AS product_code, p.active, x.attribute_name, x.value
  FROM products p LEFT JOIN LATERAL (SELECT unnest(p.attributes) AS x) ON true
),
kept AS (
  SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY product_code) = 1 OR coalesce(active, false)
),
names AS (
  SELECT attribute_name, CAST(dense_rank() OVER (ORDER BY attribute_name COLLATE "C") AS INTEGER) AS rnk
  FROM (SELECT DISTINCT attribute_name FROM kept WHERE attribute_name IS NOT NULL)
)
SELECT k.id, k.product_code, k.attribute_name, k.value,
       'Attribute ' || CAST(coalesce(n.rnk, 0) AS VARCHAR) AS slot, CAST(coalesce(n.rnk, 0) AS INTEGER) AS rank
FROM kept k LEFT JOIN names n ON n.attribute_name = k.attribute_name
