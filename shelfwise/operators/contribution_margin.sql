-- Daily credit minus debit per contribution-margin account over posted period entries.
WITH d AS (
  SELECT e.date,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '40010' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS sales,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '40090' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS preorder_sales,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '40050' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS preorder_revenue,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '40020' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS sales_discounts,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '40030' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS refunds,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '40110' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS sales_allowances,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '40100' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS chargebacks,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '50010' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS direct_product_cost,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '50020' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS purchase_price_variance,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '50040' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS production_outsourcing,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '502' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS freight_inward,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '50050' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS demo_spoilage,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '50030' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS outbound_freight_shipping,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '61080' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS shipping_supplies,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '68150' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS postage,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '61100' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS cc_processing_fees,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '61060' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS royalty_expense,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '61010' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS performance_marketing,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '61020' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS advertising,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '62070' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS commissions,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '61070' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS external_commission_expense,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '61110' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS promotional_giveaways,
    CAST(round(coalesce(sum(CASE WHEN x.account_code = '15050' THEN coalesce(x.credit, 0) - coalesce(x.debit, 0) END), 0), 2) AS DECIMAL(28,2)) AS prepaid_advertising
  FROM journal_entries e LEFT JOIN LATERAL (SELECT unnest(e.lines) AS x) ON true
  WHERE e.date BETWEEN DATE '$period_start' AND DATE '$as_of' AND e.state <> 'draft'
  GROUP BY e.date
)
SELECT *, CAST(sales + preorder_sales + preorder_revenue
               - abs(sales_discounts + refunds + sales_allowances + chargebacks) AS DECIMAL(28,2)) AS net_sales
FROM d
