-- One active listing per product and channel with its cutback in units.
WITH l AS (
  SELECT p.id, p.code, x.channel_name, x.sku, x.inventory_level_cutback_type AS ctype,
         x.inventory_level_cutback_value AS cvalue
  FROM products p, unnest(p.listings) AS t(x) WHERE x.state = 'active'
),
one AS (
  SELECT * FROM l
  QUALIFY row_number() OVER (PARTITION BY id, channel_name
                             ORDER BY sku NULLS LAST, ctype NULLS LAST, cvalue NULLS LAST) = 1
),
a AS (SELECT product_id, sum(quantity_available) AS available FROM inventory_current GROUP BY 1)
SELECT one.id, one.code, one.channel_name, one.sku AS listing_sku, one.ctype AS inventory_level_cutback_type,
       CAST(CASE WHEN one.ctype = 'percentage' THEN one.cvalue * coalesce(a.available, 0) ELSE one.cvalue END
            AS DECIMAL(28,4)) AS cutback_value
FROM one LEFT JOIN a ON a.product_id = one.id
