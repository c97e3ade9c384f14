-- Period customer invoice lines with the period sales order owning the invoiced order line.
WITH o AS (SELECT DISTINCT ON (id) * FROM sales_orders
           WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'),
ol AS (
  SELECT x.id AS sale_line_id, o.order_date, o.customer_id, o.customer_name, o.shipment_address_city,
         o.shipment_country_name
  FROM o, unnest(o.lines) AS t(x) WHERE x.id IS NOT NULL
)
SELECT i.id AS invoice_id, i.invoice_number, i.invoice_date, i.state, x.id AS line_id, x.product_code, x.quantity,
       x.unit_price, x.amount, ol.order_date, ol.customer_id, ol.customer_name, ol.shipment_address_city,
       ol.shipment_country_name
FROM account_invoices i, unnest(i.lines) AS t(x)
LEFT JOIN ol ON ol.sale_line_id = x.sale_line_id
WHERE i.invoice_type = 'out' AND i.invoice_date BETWEEN DATE '$period_start' AND DATE '$as_of'
