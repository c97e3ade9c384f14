-- Suppliers per product code in priority order, first known minimum order quantity, primary supplier.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_code, supplier_name
      ORDER BY (sequence <> 10) NULLS LAST, sequence NULLS LAST, moq NULLS LAST) AS rn
  FROM product_suppliers
),
best AS (SELECT * FROM ranked WHERE rn = 1),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY product_code
      ORDER BY (sequence <> 10) NULLS LAST, sequence NULLS LAST, moq NULLS LAST, supplier_name NULLS LAST) AS pos
  FROM best
)
SELECT product_code,
       string_agg(supplier_name, ', ' ORDER BY pos) AS supplier,
       CAST(arg_min(moq, pos) FILTER (WHERE moq IS NOT NULL) AS DECIMAL(18,4)) AS moq,
       max(CASE WHEN pos = 1 THEN supplier_name END) AS primary_supplier
FROM ordered GROUP BY 1
