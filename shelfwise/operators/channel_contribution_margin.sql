-- Contribution margin per month and channel of the invoice lines that the ledger posts.
WITH posted AS (
  SELECT date_trunc('month', e.date)::DATE AS month, l.account_code AS a, coalesce(l.credit, 0) - coalesce(l.debit, 0) AS amount,
         (SELECT max(i.sale_order_channel_name) FROM account_invoices v, unnest(v.lines) AS t(i) WHERE i.id = l.invoice_line_id) AS channel_name
  FROM journal_entries e, unnest(e.lines) AS t(l)
  WHERE e.date BETWEEN DATE '$period_start' AND DATE '$as_of' AND e.state <> 'draft'
),
sums AS (
  SELECT month, channel_name,
         coalesce(sum(amount) FILTER (a IN ('40010', '40090', '40050')), 0) AS revenue,
         coalesce(sum(amount) FILTER (a IN ('40020', '40030', '40110', '40100')), 0) AS deductions,
         coalesce(sum(amount) FILTER (a IN ('50010', '50020', '50040', '502', '50050')), 0) AS product_cost,
         coalesce(sum(amount) FILTER (a IN ('50030', '61080', '68150', '61100', '61060')), 0) AS fulfilment_cost,
         coalesce(sum(amount) FILTER (a IN ('61010', '61020', '62070', '61070', '61110', '15050')), 0) AS marketing_cost
  FROM posted
  WHERE a IN ('40010', '40090', '40050', '40020', '40030', '40110', '40100', '50010', '50020', '50040', '502', '50050', '50030',
              '61080', '68150', '61100', '61060', '61010', '61020', '62070', '61070', '61110', '15050')
  GROUP BY 1, 2
)
SELECT month, channel_name, revenue, deductions, revenue - abs(deductions) AS net_sales, product_cost, fulfilment_cost, marketing_cost,
       revenue - abs(deductions) + product_cost + fulfilment_cost + marketing_cost AS contribution_margin
FROM sums
