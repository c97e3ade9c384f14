-- Opening balance, postings and closing balance per account and month.
WITH posted AS (
  SELECT l.account_code, date_trunc('month', e.date)::DATE AS month, coalesce(l.debit, 0) AS debit, coalesce(l.credit, 0) AS credit
  FROM journal_entries e, unnest(e.lines) AS t(l) WHERE e.date <= DATE '$as_of' AND e.state <> 'draft'
),
grid AS (
  SELECT account_code, m::DATE AS month FROM (SELECT DISTINCT account_code FROM posted),
    generate_series(date_trunc('month', DATE '$period_start')::TIMESTAMP, DATE '$as_of'::TIMESTAMP, INTERVAL 1 MONTH) AS s(m)
)
SELECT g.account_code, g.month, coalesce(sum(credit - debit) FILTER (p.month < g.month), 0) AS opening,
       coalesce(sum(debit) FILTER (p.month = g.month), 0) AS debit, coalesce(sum(credit) FILTER (p.month = g.month), 0) AS credit,
       coalesce(sum(credit - debit) FILTER (p.month <= g.month), 0) AS closing
FROM grid g JOIN posted p ON p.account_code IS NOT DISTINCT FROM g.account_code
GROUP BY 1, 2
