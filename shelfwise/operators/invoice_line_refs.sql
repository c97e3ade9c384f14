-- Distinct period invoice lines with channel, order number, reference and party.
SELECT DISTINCT x.id AS invoice_line_id, i.invoice_number, i.invoice_type, i.invoice_date, i.state, i.contact_name,
       x.sale_order_channel_name, x.sale_order_number, x.sale_order_reference, x.product_code
FROM account_invoices i LEFT JOIN LATERAL (SELECT unnest(i.lines) AS x) ON true
WHERE i.invoice_date BETWEEN DATE '$period_start' AND DATE '$as_of'
