-- Posted period journal lines with net, sorted distinct cost centres and account class.
WITH l AS (
  SELECT e.number, e.date, x.id AS line_id, x.account_code, x.account_name, x.product_code, x.invoice_line_id,
         x.debit, x.credit, x.account_core_type AS t,
         list_sort(list_distinct(list_filter(list_transform(x.cost_center_lines, lambda c: c.cost_center_name),
                                             lambda n: n IS NOT NULL))) AS centres
  FROM journal_entries e LEFT JOIN LATERAL (SELECT unnest(e.lines) AS x) ON true
  WHERE e.date BETWEEN DATE '$period_start' AND DATE '$as_of' AND e.state <> 'draft'
),
c AS (SELECT *, upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS account_class FROM l)
SELECT number, date, line_id, account_code, account_name, product_code, invoice_line_id, debit, credit,
       CAST(credit - debit AS DECIMAL(19,4)) AS net,
       CASE WHEN len(centres) > 0 THEN array_to_string(centres, ', ') END AS cost_centers,
       account_class,
       CAST(CASE account_class WHEN 'Income' THEN 1 WHEN 'Expense' THEN 2 WHEN 'Asset' THEN 3
            WHEN 'Liability' THEN 4 WHEN 'Equity' THEN 5 ELSE 6 END AS INTEGER) AS class_order
FROM c
