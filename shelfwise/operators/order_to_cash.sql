-- Sold order lines with what was shipped, invoiced and posted for each.
WITH lines AS (
  SELECT o.id AS order_id, l.id AS line_id, o.order_date, o.channel_name, l.product_code, coalesce(l.quantity, 0) AS ordered
  FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id) = 1) o, unnest(o.lines) AS t(l)
  WHERE o.order_date BETWEEN DATE '$period_start' AND DATE '$as_of' AND o.state IN ('done', 'processing') AND l.line_type = 'sale'
),
bills AS (
  SELECT l.id, l.sale_line_id, l.quantity, l.amount FROM account_invoices i, unnest(i.lines) AS t(l)
  WHERE i.invoice_type = 'out' AND i.state <> 'cancel'
),
found AS (
  SELECT *,
    coalesce((SELECT sum(m.quantity) FROM shipments s, unnest(s.moves) AS t(m)
              WHERE s.state = 'done' AND m.move_type = 'outgoing' AND m.order_line_id = line_id), 0) AS shipped,
    coalesce((SELECT sum(quantity) FROM bills WHERE sale_line_id = line_id), 0) AS invoiced,
    coalesce((SELECT sum(amount) FROM bills WHERE sale_line_id = line_id), 0) AS invoiced_amount,
    coalesce((SELECT sum(coalesce(j.credit, 0) - coalesce(j.debit, 0))
              FROM journal_entries e, unnest(e.lines) AS t(j), (SELECT DISTINCT id, sale_line_id FROM bills) b
              WHERE e.state = 'posted' AND lower(j.account_core_type) = 'income' AND j.invoice_line_id = b.id
                AND b.sale_line_id = line_id), 0) AS posted_revenue
  FROM lines
)
SELECT order_id, line_id, order_date, channel_name, product_code, CAST(ordered AS DECIMAL(28,4)) AS ordered,
       CAST(shipped AS DECIMAL(28,4)) AS shipped, CAST(invoiced AS DECIMAL(28,4)) AS invoiced,
       CAST(invoiced_amount AS DECIMAL(28,4)) AS invoiced_amount, CAST(posted_revenue AS DECIMAL(28,4)) AS posted_revenue,
       CAST(ordered - shipped AS DECIMAL(28,4)) AS to_ship, CAST(shipped - invoiced AS DECIMAL(28,4)) AS to_invoice,
       CAST(invoiced_amount - posted_revenue AS DECIMAL(28,4)) AS to_post
FROM found
