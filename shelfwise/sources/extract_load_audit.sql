-- Rows, NULL keys, distinct keys and repeated deliveries of every extract.
WITH t AS (
  SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count,
         (SELECT count(*) FROM products WHERE id IS NULL) AS key_nulls,
         (SELECT count(DISTINCT id) FROM products) AS distinct_keys,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows
  UNION ALL SELECT 'sales_orders', (SELECT count(*) FROM sales_orders), (SELECT count(*) FROM sales_orders WHERE id IS NULL),
         (SELECT count(DISTINCT id) FROM sales_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders))
  UNION ALL SELECT 'shipments', (SELECT count(*) FROM shipments), (SELECT count(*) FROM shipments WHERE id IS NULL),
         (SELECT count(DISTINCT id) FROM shipments), (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments))
  UNION ALL SELECT 'purchase_orders', (SELECT count(*) FROM purchase_orders),
         (SELECT count(*) FROM purchase_orders WHERE id IS NULL), (SELECT count(DISTINCT id) FROM purchase_orders),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders))
  UNION ALL SELECT 'supplier_shipments', (SELECT count(*) FROM supplier_shipments),
         (SELECT count(*) FROM supplier_shipments WHERE id IS NULL), (SELECT count(DISTINCT id) FROM supplier_shipments),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM supplier_shipments))
  UNION ALL SELECT 'manufacturing_orders', (SELECT count(*) FROM manufacturing_orders),
         (SELECT count(*) FROM manufacturing_orders WHERE id IS NULL),
         (SELECT count(DISTINCT id) FROM manufacturing_orders),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM manufacturing_orders))
  UNION ALL SELECT 'internal_shipments', (SELECT count(*) FROM internal_shipments),
         (SELECT count(*) FROM internal_shipments WHERE id IS NULL), (SELECT count(DISTINCT id) FROM internal_shipments),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM internal_shipments))
  UNION ALL SELECT 'account_invoices', (SELECT count(*) FROM account_invoices),
         (SELECT count(*) FROM account_invoices WHERE id IS NULL), (SELECT count(DISTINCT id) FROM account_invoices),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM account_invoices))
  UNION ALL SELECT 'journal_entries', (SELECT count(*) FROM journal_entries),
         (SELECT count(*) FROM journal_entries WHERE number IS NULL),
         (SELECT count(DISTINCT number) FROM journal_entries),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM journal_entries))
  UNION ALL SELECT 'inventory_current', (SELECT count(*) FROM inventory_current),
         (SELECT count(*) FROM inventory_current WHERE product_id IS NULL),
         (SELECT count(DISTINCT product_id) FROM inventory_current),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_current))
  UNION ALL SELECT 'inventory_moves', (SELECT count(*) FROM inventory_moves),
         (SELECT count(*) FROM inventory_moves WHERE id IS NULL), (SELECT count(DISTINCT id) FROM inventory_moves),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_moves))
  UNION ALL SELECT 'product_suppliers', (SELECT count(*) FROM product_suppliers),
         (SELECT count(*) FROM product_suppliers WHERE product_code IS NULL),
         (SELECT count(DISTINCT product_code) FROM product_suppliers),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM product_suppliers))
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(key_nulls AS BIGINT) AS key_nulls,
       CAST(distinct_keys AS BIGINT) AS distinct_keys, CAST(row_count - distinct_rows AS BIGINT) AS repeated_rows
FROM t
