-- Units and gross per day, code, state, line type and invoice place.
WITH orders AS (
  SELECT * FROM sales_orders
  WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT o.order_date, l.product_code, o.state, l.line_type AS sale_type, o.invoice_region_name,
       o.invoice_country_name, o.invoice_address_city,
       CAST(sum(l.quantity) AS DECIMAL(28,4)) AS quantity,
       CAST(sum(l.quantity * l.list_price) AS DECIMAL(38,8)) AS gross_sales
FROM orders o LEFT JOIN LATERAL (SELECT unnest(o.lines) AS l) t ON TRUE
GROUP BY ALL
