-- Per product: means and the cutback sum over the cost x price x listing fan-out, then shared codes
-- resolved by row count. Means are rounded half away from zero to 8 places, as a decimal average is.
WITH c AS (
  SELECT p.*, unnest(CASE WHEN coalesce(len(p.costs), 0) = 0 THEN [NULL::DECIMAL(18,4)]
                          ELSE list_transform(p.costs, lambda x: x.cost) END) AS cost
  FROM products p
),
l AS (
  SELECT c.*, unnest(CASE WHEN coalesce(len(c.list_prices), 0) = 0 THEN [NULL::DECIMAL(18,4)]
                          ELSE list_transform(c.list_prices, lambda x: x.list_price) END) AS lp
  FROM c
),
k AS (
  SELECT l.*, unnest(CASE WHEN coalesce(len(l.listings), 0) = 0 THEN [NULL::DECIMAL(18,4)]
                          ELSE list_transform(l.listings, lambda x: x.inventory_level_cutback_value) END) AS cut
  FROM l
),
agg AS (
  SELECT id, regexp_replace(code, '^\s+|\s+$$', '', 'g') AS product_code, variant_name, template_name,
         template_code, category_name, brand_name, product_type, active, sellable, purchasable, is_gift_card,
         sum(cost) AS sc, count(cost) AS nc, sum(lp) AS sl, count(lp) AS nl, sum(cut) AS cutback_value
  FROM k GROUP BY ALL
),
means AS (
  SELECT *,
    CASE WHEN nc > 0 THEN CAST(sign(sc) * ((abs(CAST(sc * 100000000 AS HUGEINT)) * 2 + nc) // (2 * nc)) AS DECIMAL(38,0))
                          * CAST(0.00000001 AS DECIMAL(9,8)) END AS cost_price,
    CASE WHEN nl > 0 THEN CAST(sign(sl) * ((abs(CAST(sl * 100000000 AS HUGEINT)) * 2 + nl) // (2 * nl)) AS DECIMAL(38,0))
                          * CAST(0.00000001 AS DECIMAL(9,8)) END AS list_price,
    count(*) OVER (PARTITION BY product_code) AS rows_with_code
  FROM agg
)
SELECT id, product_code, variant_name, template_name, template_code, category_name, brand_name, product_type,
       active, sellable, purchasable, is_gift_card, cost_price, list_price, cutback_value
FROM means WHERE rows_with_code = 1 OR active
