-- Merchandise products created in the period with shared trimmed codes resolved.
WITH c AS (
  SELECT id, regexp_replace(code, '^\s+|\s+$$', '', 'g') AS trimmed_code, variant_name, template_name, category_name,
         category_root_name, brand_name, active, create_date
  FROM products
  WHERE CAST(timezone('UTC', create_date) AS DATE) BETWEEN DATE '$period_start' AND DATE '$as_of'
    AND category_root_name IS NOT NULL
    AND category_root_name NOT IN ('SERVICE', 'To be Classified', 'PACKAGING', 'OPTIONS_HIDDEN_PRODUCT')
)
SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY trimmed_code) = 1 OR coalesce(active, false)
