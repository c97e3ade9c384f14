-- Twelve measures per order line, its margin, whether it was shipped, and order aging.
WITH orders AS (
  SELECT * FROM sales_orders WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of' QUALIFY row_number() OVER (PARTITION BY id) = 1
),
lines AS (
  SELECT o.* EXCLUDE (lines), l, l IS NOT NULL AS has_line, coalesce(NOT lower(l.product_code) LIKE '%ship%', FALSE) AS goods,
         coalesce(lower(l.product_code) LIKE '%ship%', FALSE) AS freight, coalesce(o.state IN ('done', 'processing'), FALSE) AS live,
         coalesce(l.line_type = 'sale', FALSE) AS sale, coalesce(l.line_type = 'return', FALSE) AS back,
         l.quantity * l.list_price AS gross, date_diff('day', o.order_date, DATE '$as_of') AS age
  FROM orders o LEFT JOIN LATERAL (SELECT unnest(o.lines) AS l) ON TRUE
),
measured AS (
  SELECT *,
    CASE WHEN has_line THEN CASE WHEN sale AND live AND goods THEN gross ELSE 0 END END AS gross_sales,
    CASE WHEN has_line THEN CASE WHEN goods AND l.list_price > l.unit_price THEN (l.list_price - l.unit_price) * l.quantity ELSE 0 END END AS discounts,
    CASE WHEN has_line THEN CASE WHEN sale AND live AND goods THEN l.gross_profit_cpny_ccy_cache ELSE 0 END END AS gross_profit,
    CASE WHEN has_line THEN CASE WHEN sale AND live AND goods THEN l.cost_price_cpny_ccy_cache ELSE 0 END END AS cogs,
    CASE WHEN has_line THEN CASE WHEN sale AND live AND freight THEN gross ELSE 0 END END AS shipping,
    CASE WHEN has_line THEN CASE WHEN back AND live THEN abs(gross) ELSE 0 END END AS returned,
    CASE WHEN has_line THEN CASE WHEN sale AND live AND goods THEN l.quantity ELSE 0 END END AS quantity_units,
    CASE WHEN has_line THEN CASE WHEN back AND live THEN abs(l.quantity) ELSE 0 END END AS returned_units,
    CASE WHEN has_line THEN CASE WHEN sale AND state = 'done' THEN gross ELSE 0 END END AS value_shipped,
    CASE WHEN has_line THEN CASE WHEN sale AND goods AND state = 'processing' THEN l.quantity ELSE 0 END END AS quantity_open_orders,
    CASE WHEN has_line THEN CASE WHEN sale AND goods AND state = 'cancel' THEN l.quantity ELSE 0 END END AS quantity_cancel_orders,
    CASE WHEN has_line THEN CASE WHEN sale AND state = 'cancel' THEN gross ELSE 0 END END AS gross_cancel_orders
  FROM lines
),
shipped AS (
  SELECT DISTINCT m.order_line_id FROM shipments s, unnest(s.moves) AS t(m) WHERE s.shipped_at IS NOT NULL AND s.state <> 'cancel'
)
SELECT order_id, order_number, order_date, state, channel_name, customer_id, customer_name, sales_person_name, shipment_address_city,
       shipment_region_name, shipment_country_name, shipping_start_date, shipping_end_date, l.id AS sale_line_id, l.line_type AS sale_type,
       l.product_id, l.product_code, l.list_price, l.unit_price,
       CAST(gross_sales AS DECIMAL(28,4)) AS gross_sales, CAST(discounts AS DECIMAL(28,4)) AS discounts,
       CAST(gross_profit AS DECIMAL(28,4)) AS gross_profit, CAST(cogs AS DECIMAL(28,4)) AS cogs, CAST(shipping AS DECIMAL(28,4)) AS shipping,
       CAST(returned AS DECIMAL(28,4)) AS returned, CAST(quantity_units AS DECIMAL(28,4)) AS quantity_units,
       CAST(returned_units AS DECIMAL(28,4)) AS returned_units, CAST(value_shipped AS DECIMAL(28,4)) AS value_shipped,
       CAST(quantity_open_orders AS DECIMAL(28,4)) AS quantity_open_orders, CAST(quantity_cancel_orders AS DECIMAL(28,4)) AS quantity_cancel_orders,
       CAST(gross_cancel_orders AS DECIMAL(28,4)) AS gross_cancel_orders,
       CAST(gross_profit AS DOUBLE) / nullif(CAST(CAST(gross_sales AS DECIMAL(28,4)) AS DOUBLE), 0) AS profit_margin,
       CASE WHEN l.id IN (SELECT order_line_id FROM shipped WHERE order_line_id IS NOT NULL) THEN 'Sales (Shipped)' ELSE 'Sales (Open Orders)' END AS legend,
       CASE WHEN state = 'processing' THEN age END AS order_age_days,
       CASE WHEN state <> 'processing' THEN NULL WHEN age >= 120 THEN '120+' ELSE (greatest(age, 1) - 1) // 15 * 15 + 1 || '-' || ((greatest(age, 1) - 1) // 15 + 1) * 15 END AS days_15,
       CASE WHEN state <> 'processing' THEN NULL WHEN age >= 180 THEN '180+' ELSE (greatest(age, 1) - 1) // 30 * 30 + 1 || '-' || ((greatest(age, 1) - 1) // 30 + 1) * 30 END AS days_30,
       CASE WHEN state <> 'processing' THEN NULL WHEN age >= 240 THEN '240+' ELSE (greatest(age, 1) - 1) // 60 * 60 + 1 || '-' || ((greatest(age, 1) - 1) // 60 + 1) * 60 END AS days_60,
       CASE WHEN state <> 'processing' THEN NULL WHEN age >= 360 THEN '360+' ELSE (greatest(age, 1) - 1) // 90 * 90 + 1 || '-' || ((greatest(age, 1) - 1) // 90 + 1) * 90 END AS days_90,
       CASE WHEN age >= 120 THEN 8 ELSE (greatest(age, 1) - 1) // 15 END AS sort_15, CASE WHEN age >= 180 THEN 6 ELSE (greatest(age, 1) - 1) // 30 END AS sort_30,
       CASE WHEN age >= 240 THEN 4 ELSE (greatest(age, 1) - 1) // 60 END AS sort_60, CASE WHEN age >= 360 THEN 4 ELSE (greatest(age, 1) - 1) // 90 END AS sort_90
FROM measured
