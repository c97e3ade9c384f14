-- Number, date and tax of every period invoice.
SELECT id AS invoice_id, invoice_number, invoice_date, tax_amount
FROM account_invoices WHERE invoice_date BETWEEN DATE '$period_start' AND DATE '$as_of'
