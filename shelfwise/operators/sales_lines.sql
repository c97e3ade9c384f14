-- Flat period order lines; a lineless order keeps one row of NULL line fields.
WITH orders AS (
  SELECT * FROM sales_orders
  WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT o.order_id, o.order_number, o.order_date, o.state, o.channel_name, o.warehouse_name,
       o.customer_id, o.customer_name, o.shipment_address_city, o.shipment_region_name,
       o.shipment_country_name, l.id AS line_id, l.line_type, l.product_id, l.product_code,
       l.quantity, l.list_price, l.unit_price,
       CAST(l.quantity * l.list_price AS DECIMAL(37,8)) AS gross
FROM orders o LEFT JOIN LATERAL (SELECT unnest(o.lines) AS l) t ON TRUE
