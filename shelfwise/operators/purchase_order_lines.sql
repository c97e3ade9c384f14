-- Purchase lines of period orders.
SELECT o.id AS po_id, o.number, o.state, o.supplier_name, o.purchase_date, o.requested_shipping_date,
       o.requested_delivery_date, l.id AS line_id, l.product_code, l.quantity, l.unit_price, l.amount,
       l.requested_shipping_date AS line_requested_shipping_date,
       l.requested_delivery_date AS line_requested_delivery_date
FROM purchase_orders o, unnest(o.lines) AS t(l)
WHERE o.purchase_date BETWEEN DATE '$period_start' AND DATE '$as_of' AND l.line_type = 'purchase'
