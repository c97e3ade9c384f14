-- Every stored order row of the period.
SELECT order_id, order_number, order_date FROM sales_orders
WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'
