-- Spend, fill rate, punctuality and lead time per supplier, spellings merged.
WITH lines AS (
  SELECT nullif(lower(trim(regexp_replace(o.supplier_name, '\s+', ' ', 'g'))), '') AS supplier, o.id AS po_id, o.purchase_date, l.*
  FROM purchase_orders o, unnest(o.lines) AS t(l)
  WHERE o.purchase_date BETWEEN DATE '$period_start' AND DATE '$as_of' AND o.state <> 'cancel' AND l.line_type = 'purchase'
),
ordered AS (
  SELECT supplier, count(DISTINCT po_id) AS orders, CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,4)) AS ordered_units,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS ordered_amount
  FROM lines GROUP BY 1
),
received AS (
  SELECT supplier, sum(m.quantity) AS units, avg(date_diff('day', l.purchase_date, s.effective_date)) AS lead_days,
         avg(CAST(s.effective_date <= l.requested_delivery_date AS INTEGER)) AS on_time
  FROM supplier_shipments s, unnest(s.moves) AS t(m) JOIN lines l ON l.id = m.order_line_id
  WHERE s.state = 'done' AND s.effective_date IS NOT NULL AND m.from_location_type = 'supplier' AND m.to_location_type = 'storage'
  GROUP BY 1
)
SELECT o.supplier, orders, ordered_units, ordered_amount, CAST(coalesce(r.units, 0) AS DECIMAL(28,4)) AS received_units,
       CAST(coalesce(r.units, 0) AS DOUBLE) / nullif(CAST(ordered_units AS DOUBLE), 0) AS fill_rate, r.on_time AS on_time_rate, r.lead_days
FROM ordered o LEFT JOIN received r ON r.supplier IS NOT DISTINCT FROM o.supplier
