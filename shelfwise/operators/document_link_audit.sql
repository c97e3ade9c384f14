-- References between documents: all, missing and broken ones.
WITH orders AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id) = 1),
sale_lines AS (SELECT l.id, l.product_id FROM orders o, unnest(o.lines) AS t(l)),
purchase_lines AS (SELECT l.id FROM purchase_orders o, unnest(o.lines) AS t(l)),
bill_lines AS (SELECT l.* FROM account_invoices i, unnest(i.lines) AS t(l)),
sent AS (SELECT m.* FROM shipments s, unnest(s.moves) AS t(m)),
arrived AS (SELECT m.* FROM supplier_shipments s, unnest(s.moves) AS t(m)),
links AS (
  SELECT 'shipments.moves.order_id' AS link, order_id AS value, order_id IN (SELECT id FROM orders) AS found FROM sent
  UNION ALL SELECT 'shipments.moves.order_line_id', order_line_id, order_line_id IN (SELECT id FROM sale_lines WHERE id IS NOT NULL) FROM sent
  UNION ALL SELECT 'account_invoices.lines.sale_line_id', sale_line_id, sale_line_id IN (SELECT id FROM sale_lines WHERE id IS NOT NULL) FROM bill_lines
  UNION ALL SELECT 'supplier_shipments.moves.order_id', order_id, order_id IN (SELECT id FROM purchase_orders) FROM arrived
  UNION ALL SELECT 'supplier_shipments.moves.order_line_id', order_line_id, order_line_id IN (SELECT id FROM purchase_lines WHERE id IS NOT NULL) FROM arrived
  UNION ALL SELECT 'account_invoices.lines.purchase_line_id', purchase_line_id, purchase_line_id IN (SELECT id FROM purchase_lines WHERE id IS NOT NULL) FROM bill_lines
  UNION ALL SELECT 'journal_entries.lines.invoice_line_id', l.invoice_line_id, l.invoice_line_id IN (SELECT id FROM bill_lines WHERE id IS NOT NULL)
            FROM journal_entries e, unnest(e.lines) AS t(l)
  UNION ALL SELECT 'sales_orders.lines.product_id', product_id, product_id IN (SELECT id FROM products) FROM sale_lines
  UNION ALL SELECT 'inventory_current.product_id', product_id, product_id IN (SELECT id FROM products) FROM inventory_current
  UNION ALL SELECT 'inventory_moves.product_id', product_id, product_id IN (SELECT id FROM products)
            FROM (SELECT DISTINCT ON (id) id, product_id FROM inventory_moves)
)
SELECT link, count(*) AS total, count(*) FILTER (value IS NULL) AS unlinked, count(*) FILTER (value IS NOT NULL AND NOT found) AS broken,
       count(*) FILTER (value IS NOT NULL AND NOT found) / nullif(count(value), 0) AS broken_rate
FROM links GROUP BY 1
