-- Reorder point per product code against available and ordered stock. Days are held in hundredths.
WITH codes AS (
  SELECT DISTINCT regexp_replace(code, '^\s+|\s+$$', '', 'g') AS product_code FROM products WHERE active AND purchasable AND code IS NOT NULL
),
sold AS (
  SELECT regexp_replace(l.product_code, '^\s+|\s+$$', '', 'g') AS product_code, sum(l.quantity) AS units
  FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id) = 1) o, unnest(o.lines) AS t(l)
  WHERE o.order_date > DATE '$as_of' - INTERVAL 90 DAY AND o.order_date <= DATE '$as_of' AND o.state IN ('done', 'processing') AND l.line_type = 'sale'
  GROUP BY 1
),
lead AS (
  SELECT regexp_replace(l.product_code, '^\s+|\s+$$', '', 'g') AS product_code,
         CAST(floor(CAST(sum(date_diff('day', purchase_date, s.effective_date)) AS DOUBLE) * 100 / count(purchase_date) + 0.5) AS HUGEINT) AS hundredths
  FROM supplier_shipments s, unnest(s.moves) AS t(m)
  JOIN (SELECT o.purchase_date, l FROM purchase_orders o, unnest(o.lines) AS t(l) WHERE o.state <> 'cancel') ON l.id = m.order_line_id
  WHERE s.state <> 'cancel' AND s.effective_date <= DATE '$as_of'
  GROUP BY 1 HAVING count(purchase_date) > 0
),
stock AS (SELECT regexp_replace(product_code, '^\s+|\s+$$', '', 'g') AS product_code, sum(quantity_available) AS units FROM inventory_current GROUP BY 1),
due AS (
  SELECT regexp_replace(l.product_code, '^\s+|\s+$$', '', 'g') AS product_code, sum(l.quantity) AS units FROM purchase_orders o, unnest(o.lines) AS t(l)
  WHERE o.state IN ('confirmed', 'processing') AND l.line_type = 'purchase' GROUP BY 1
),
kept AS (
  SELECT *, regexp_replace(product_code, '^\s+|\s+$$', '', 'g') AS code FROM product_suppliers
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(product_code, '^\s+|\s+$$', '', 'g'), supplier_name
                             ORDER BY (sequence <> 10) NULLS LAST, sequence NULLS LAST, moq NULLS LAST) = 1
),
offers AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY (sequence <> 10) NULLS LAST, sequence NULLS LAST, moq NULLS LAST, supplier_name NULLS LAST) AS pos
  FROM kept
),
best AS (
  SELECT code AS product_code, max(CASE WHEN pos = 1 THEN supplier_name END) AS primary_supplier, arg_min(moq, pos) FILTER (moq IS NOT NULL) AS moq
  FROM offers GROUP BY 1
),
joined AS (
  SELECT c.product_code, coalesce(s.units, 0) AS sold, l.hundredths, coalesce(k.units, 0) AS available, coalesce(d.units, 0) AS on_order, primary_supplier, moq,
         CAST(coalesce(s.units, 0) * 10000 AS HUGEINT) * (l.hundredths + 700) AS need
  FROM codes c LEFT JOIN sold s USING (product_code) LEFT JOIN lead l USING (product_code) LEFT JOIN stock k USING (product_code)
  LEFT JOIN due d USING (product_code) LEFT JOIN best b USING (product_code)
),
points AS (SELECT *, CASE WHEN sold <> 0 THEN need // 90000000 + CASE WHEN need % 90000000 > 0 THEN 1 ELSE 0 END END AS point FROM joined)
SELECT product_code, CAST(sold AS DECIMAL(28,4)) AS units_90d, CAST(hundredths / 100 AS DECIMAL(18,2)) AS lead_days, CAST(point AS DECIMAL(28,0)) AS reorder_point,
       CAST(available AS DECIMAL(28,4)) AS available, CAST(on_order AS DECIMAL(28,4)) AS on_order, primary_supplier, moq,
       CAST(CASE WHEN point - available - on_order > 0 THEN greatest(point - available - on_order, moq) WHEN point IS NOT NULL THEN 0 END AS DECIMAL(28,4)) AS suggested_units
FROM points
