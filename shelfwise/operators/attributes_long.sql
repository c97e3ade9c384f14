-- One row per product and attribute (a product without attributes gives one NULL row) with the
-- display name: '_' and '-' as spaces, title case, then 'Sku' to 'SKU' and 'Ba' to 'BA'.
WITH r AS (
  SELECT p.id, p.code, x.attribute_name, x.value
  FROM products p LEFT JOIN LATERAL (SELECT unnest(p.attributes) AS x) ON true
),
s AS (SELECT *, translate(attribute_name, '_-', '  ') AS sp FROM r)
SELECT id, code, attribute_name,
  replace(replace(
    array_to_string(list_transform(range(1, length(sp) + 1), lambda i:
      CASE WHEN i = 1 OR NOT regexp_matches(substr(sp, i - 1, 1), '^\p{L}$$')
           THEN upper(substr(sp, i, 1)) ELSE lower(substr(sp, i, 1)) END), ''),
    'Sku', 'SKU'), 'Ba', 'BA') AS clean_name,
  value
FROM s
