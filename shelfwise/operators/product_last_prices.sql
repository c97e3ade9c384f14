-- Merchandise products with each cost, list price and attribute, and last prices billed and paid on receipt.
WITH bills AS (
  SELECT l.product_code, l.unit_price FROM account_invoices i, unnest(i.lines) AS t(l)
  WHERE i.invoice_type = 'in' AND i.state <> 'cancel' AND l.unit_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.product_code ORDER BY i.invoice_date DESC NULLS LAST, l.unit_price DESC) = 1
),
paid AS (
  SELECT l.product_code, m.unit_price
  FROM supplier_shipments s, unnest(s.moves) AS t(m)
  JOIN (SELECT o.purchase_date, l FROM purchase_orders o, unnest(o.lines) AS t(l) WHERE o.state IN ('done', 'processing')) ON l.id = m.order_line_id
  WHERE m.state = 'done' AND m.from_location_type = 'supplier' AND m.to_location_type = 'storage' AND m.effective_date IS NOT NULL
    AND purchase_date IS NOT NULL AND l.unit_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.product_code ORDER BY purchase_date DESC, m.unit_price DESC NULLS LAST) = 1
)
SELECT DISTINCT p.id, p.code AS product_code, variant_name, template_name, template_code, category_name, brand_name, product_type, active, sellable,
       manufacturable, purchasable, hs_code, create_date, fulfil_strategy, consumable, length, c.cost AS cost_price, lp.list_price,
       a.attribute_name, a.value, paid.unit_price AS lr_po_price, bills.unit_price AS lr_invoice_price
FROM products p
LEFT JOIN LATERAL (SELECT unnest(p.costs) AS c) ON TRUE
LEFT JOIN LATERAL (SELECT unnest(p.list_prices) AS lp) ON TRUE
LEFT JOIN LATERAL (SELECT unnest(p.attributes) AS a) ON TRUE
LEFT JOIN paid ON paid.product_code = p.code
LEFT JOIN bills ON bills.product_code = p.code
WHERE category_root_name NOT IN ('SERVICE', 'To be Classified', 'PACKAGING', 'OPTIONS_HIDDEN_PRODUCT')
