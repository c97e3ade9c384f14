"""Accounting reports over ``journal_entries`` and customer invoices: daily contribution margin
by account, journal line detail, and customer invoice lines with their originating order.

Journal entries are unique per number. The contribution margin is one grouped
aggregation per entry date with one conditional sum per account, so each task
folds its lines into one partial row per date before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import terms as T
from shelfwise.functions.nested import unnest
from shelfwise.functions.text import proper_first
from shelfwise.operators.sales import order_lines
from shelfwise.params import Params

# Contribution-margin accounts: general-ledger account code and report column, by group.
CONTRIBUTION_ACCOUNTS = (
    # revenue
    ("40010", "sales"), ("40090", "preorder_sales"), ("40050", "preorder_revenue"),
    # deductions from revenue
    ("40020", "sales_discounts"), ("40030", "refunds"), ("40110", "sales_allowances"), ("40100", "chargebacks"),
    # product cost
    ("50010", "direct_product_cost"), ("50020", "purchase_price_variance"), ("50040", "production_outsourcing"),
    ("502", "freight_inward"), ("50050", "demo_spoilage"),
    # fulfilment cost
    ("50030", "outbound_freight_shipping"), ("61080", "shipping_supplies"), ("68150", "postage"),
    ("61100", "cc_processing_fees"), ("61060", "royalty_expense"),
    # marketing cost
    ("61010", "performance_marketing"), ("61020", "advertising"), ("62070", "commissions"),
    ("61070", "external_commission_expense"), ("61110", "promotional_giveaways"), ("15050", "prepaid_advertising"),
)
REVENUE = ("sales", "preorder_sales", "preorder_revenue")
DEDUCTIONS = ("sales_discounts", "refunds", "sales_allowances", "chargebacks")
PRODUCT_COST = ("direct_product_cost", "purchase_price_variance", "production_outsourcing", "freight_inward", "demo_spoilage")
FULFILMENT_COST = ("outbound_freight_shipping", "shipping_supplies", "postage", "cc_processing_fees", "royalty_expense")
MARKETING_COST = ("performance_marketing", "advertising", "commissions", "external_commission_expense",
                  "promotional_giveaways", "prepaid_advertising")

# Sort order of account classes in the journal summary; other classes come last (6).
CLASS_ORDER = (("Income", 1), ("Expense", 2), ("Asset", 3), ("Liability", 4), ("Equity", 5))


def posted_entries(je: DataFrame, p: Params) -> DataFrame:
    """Entries dated in the period whose state is known and not 'draft'."""
    return je.where(T.in_period(F.col("date"), p) & (F.col("state") != "draft"))


def contribution_margin(je: DataFrame, p: Params, accounts=CONTRIBUTION_ACCOUNTS) -> DataFrame:
    """Per entry date: credit minus debit per contribution-margin account (rounded to cents, 0
    when none) and net sales = revenue - |deductions|, from the rounded values."""
    lines = unnest(posted_entries(je, p), "lines", ["account_code", "debit", "credit"], keep=["date"], outer=True)
    amount = F.coalesce(F.col("credit"), F.lit(0)) - F.coalesce(F.col("debit"), F.lit(0))
    sums = [F.round(T.sum_if(F.col("account_code") == code, amount, "decimal(29,4)"), 2).cast("decimal(28,2)")
            .alias(name) for code, name in accounts]
    daily = lines.groupBy("date").agg(*sums)
    revenue = sum((F.col(c) for c in REVENUE[1:]), F.col(REVENUE[0]))
    deductions = sum((F.col(c) for c in DEDUCTIONS[1:]), F.col(DEDUCTIONS[0]))
    return daily.withColumn("net_sales", (revenue - F.abs(deductions)).cast("decimal(28,2)"))


def channel_contribution_margin(je: DataFrame, inv: DataFrame, p: Params) -> DataFrame:
    """Contribution margin per month and sales channel. A ledger line belongs to the channel of the
    invoice line that it posts, or to none; over all channels, each group equals the ledger."""
    codes = {name: code for code, name in CONTRIBUTION_ACCOUNTS}
    lines = unnest(posted_entries(je, p), "lines", ["account_code", "debit", "credit", "invoice_line_id"],
                   keep=[F.trunc("date", "month").alias("month")], outer=False)
    lines = lines.where(F.col("account_code").isin(*codes.values()))
    channels = unnest(inv, "lines", {"id": "invoice_line_id", "sale_order_channel_name": "channel_name"}, outer=False)
    channels = channels.where(F.col("invoice_line_id").isNotNull()).groupBy("invoice_line_id").agg(F.max("channel_name").alias("channel_name"))
    amount = F.coalesce(F.col("credit"), F.lit(0)) - F.coalesce(F.col("debit"), F.lit(0))

    def group(names: tuple[str, ...], label: str) -> Column:
        return T.sum_if(F.col("account_code").isin(*[codes[n] for n in names]), amount).alias(label)

    sums = lines.join(channels, "invoice_line_id", "left").groupBy("month", "channel_name").agg(
        group(REVENUE, "revenue"), group(DEDUCTIONS, "deductions"), group(PRODUCT_COST, "product_cost"),
        group(FULFILMENT_COST, "fulfilment_cost"), group(MARKETING_COST, "marketing_cost"))
    net = (F.col("revenue") - F.abs("deductions")).cast("decimal(28,4)")
    margin = F.col("net_sales") + F.col("product_cost") + F.col("fulfilment_cost") + F.col("marketing_cost")
    return sums.withColumn("net_sales", net).select(
        "month", "channel_name", "revenue", "deductions", "net_sales", "product_cost", "fulfilment_cost", "marketing_cost",
        margin.cast("decimal(28,4)").alias("contribution_margin"))


def _class_order(account_class: Column) -> Column:
    out = F.lit(6)
    for name, rank in reversed(CLASS_ORDER):
        out = F.when(account_class == name, F.lit(rank)).otherwise(out)
    return out.cast("int")


def journal_lines(je: DataFrame, p: Params) -> DataFrame:
    """Posted period journal lines with debit, credit, net, the sorted distinct cost centres and
    the account class with its sort order; an entry without lines keeps one row."""
    lines = unnest(posted_entries(je, p), "lines",
                   {"id": "line_id", "account_code": "account_code", "account_name": "account_name",
                    "product_code": "product_code", "invoice_line_id": "invoice_line_id", "debit": "debit",
                    "credit": "credit", "account_core_type": "core_type", "cost_center_lines": "centres"},
                   keep=["number", "date"], outer=True)
    names = F.array_sort(F.array_distinct(F.filter(F.col("centres.cost_center_name"), lambda n: n.isNotNull())))
    account_class = proper_first(F.col("core_type"))
    return lines.select(
        "number", "date", "line_id", "account_code", "account_name", "product_code", "invoice_line_id", "debit",
        "credit", (F.col("credit") - F.col("debit")).cast("decimal(19,4)").alias("net"),
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("cost_centers"),
        account_class.alias("account_class"), _class_order(account_class).alias("class_order"))


def customer_invoice_lines(inv: DataFrame, so: DataFrame, p: Params) -> DataFrame:
    """Lines of period customer ('out') invoices with the date, customer and ship-to place of the
    period sales order owning the invoiced order line (NULL when there is none)."""
    heads = inv.where((F.col("invoice_type") == "out") & T.in_period(F.col("invoice_date"), p))
    lines = unnest(heads, "lines", {"id": "line_id", "product_code": "product_code", "quantity": "quantity",
                                    "unit_price": "unit_price", "amount": "amount", "sale_line_id": "sale_line_id"},
                   keep=[F.col("id").alias("invoice_id"), "invoice_number", "invoice_date", "state"], outer=False)
    orders = order_lines(so, p, ["order_date", "customer_id", "customer_name", "shipment_address_city",
                                 "shipment_country_name"], {"id": "sale_line_id"}, outer=False)
    orders = orders.where(F.col("sale_line_id").isNotNull())
    joined = lines.join(orders, "sale_line_id", "left")
    return joined.select("invoice_id", "invoice_number", "invoice_date", "state", "line_id", "product_code",
                         "quantity", "unit_price", "amount", "order_date", "customer_id", "customer_name",
                         "shipment_address_city", "shipment_country_name")
