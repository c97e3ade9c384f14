-- Distinct descriptive product rows, every product, without the price fan-out.
SELECT DISTINCT id, code, variant_name, template_name, template_code, category_name, category_root_name,
       brand_name, product_type, active, sellable, purchasable,
       CAST(NULL AS DECIMAL(18,4)) AS cost, CAST(NULL AS DECIMAL(18,4)) AS list_price
FROM products
