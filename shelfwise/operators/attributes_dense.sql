-- Every product with every cleaned attribute name; the largest non-NULL value or '(Blank)'.
WITH a AS (
  SELECT p.id, x.attribute_name, x.value, translate(x.attribute_name, '_-', '  ') AS sp
  FROM products p, unnest(p.attributes) AS t(x)
),
c AS (
  SELECT id, value, coalesce(replace(replace(
    array_to_string(list_transform(range(1, length(sp) + 1), lambda i:
      CASE WHEN i = 1 OR NOT regexp_matches(substr(sp, i - 1, 1), '^\p{L}$$')
           THEN upper(substr(sp, i, 1)) ELSE lower(substr(sp, i, 1)) END), ''),
    'Sku', 'SKU'), 'Ba', 'BA'), '(Blank)') AS name
  FROM a
),
names AS (SELECT DISTINCT name FROM c),
v AS (SELECT id, name, max(value COLLATE "C") AS value FROM c WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT p.id, p.code, n.name AS attribute_name, coalesce(v.value, '(Blank)') AS value
FROM products p CROSS JOIN names n LEFT JOIN v ON v.id = p.id AND v.name = n.name
