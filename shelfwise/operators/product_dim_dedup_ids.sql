-- Priced product rows; a trimmed code's rows stay if one product id uses it or the product is active.
WITH c AS (
  SELECT p.*, unnest(CASE WHEN coalesce(len(p.costs), 0) = 0 THEN [NULL::DECIMAL(18,4)]
                          ELSE list_transform(p.costs, lambda x: x.cost) END) AS cost
  FROM products p
),
r AS (
  SELECT c.id, regexp_replace(c.code, '^\s+|\s+$$', '', 'g') AS trimmed_code, c.variant_name, c.category_name,
         c.category_root_name, c.brand_name, c.active, c.cost,
         unnest(CASE WHEN coalesce(len(c.list_prices), 0) = 0 THEN [NULL::DECIMAL(18,4)]
                     ELSE list_transform(c.list_prices, lambda x: x.list_price) END) AS list_price
  FROM c
),
priced AS (SELECT * FROM r WHERE cost IS NOT NULL OR list_price IS NOT NULL),
counted AS (SELECT *, count(DISTINCT id) OVER (PARTITION BY trimmed_code) AS ids FROM priced)
SELECT DISTINCT id, trimmed_code, variant_name, category_name, category_root_name, brand_name, active, cost, list_price
FROM counted WHERE ids = 1 OR active
