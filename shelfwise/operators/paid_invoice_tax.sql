-- Paid period invoices with a non-shipping line: earliest order date of those lines, header tax once.
SELECT i.id AS invoice_id, any_value(i.invoice_number) AS invoice_number, min(x.sale_order_date) AS order_date,
       any_value(i.tax_amount) AS tax_amount
FROM account_invoices i, unnest(i.lines) AS t(x)
WHERE i.state = 'paid' AND i.invoice_date BETWEEN DATE '$period_start' AND DATE '$as_of'
  AND NOT contains(lower(x.product_code), 'ship')
GROUP BY i.id
