"""Following a line of one document through the documents that answer it.

Shipments, invoices and ledger entries are each summed per line that they refer to before they
are joined, so a line with several of each keeps its one row and no sum is multiplied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import terms as T
from shelfwise.functions.nested import unnest
from shelfwise.operators.sales import order_lines
from shelfwise.params import Params

AMOUNT = "decimal(28,4)"
PRICE_TOLERANCE = 0.01


def total(value: Column | str) -> Column:
    """Sum with NULL as 0."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(AMOUNT)


def or_zero(*names: str) -> dict[str, Column]:
    return {n: F.coalesce(F.col(n), F.lit(0)).cast(AMOUNT) for n in names}


def invoice_lines_for(inv: DataFrame, invoice_type: str, link: str) -> DataFrame:
    """Lines of live invoices of a type that name a line of an order in ``link``."""
    heads = inv.where((F.col("invoice_type") == invoice_type) & (F.col("state") != "cancel"))
    lines = unnest(heads, "lines", {"id": "invoice_line_id", "quantity": "quantity", "amount": "amount", link: "line_id"}, outer=False)
    return lines.where(F.col("line_id").isNotNull())


def order_to_cash(so: DataFrame, shp: DataFrame, inv: DataFrame, je: DataFrame, p: Params) -> DataFrame:
    """Each sold line of a live period order with what was shipped, invoiced and posted as income for
    it at any date, and what is left to ship, to invoice and to post."""
    lines = order_lines(so, p, ["id", "order_date", "channel_name", "state"],
                        {"id": "line_id", "line_type": "line_type", "product_code": "product_code", "quantity": "ordered"}, outer=False)
    lines = lines.where((F.col("line_type") == "sale") & T.live(F.col("state")))

    moves = unnest(shp.where(F.col("state") == "done"), "moves",
                   {"move_type": "move_type", "order_line_id": "line_id", "quantity": "quantity"}, outer=False)
    moves = moves.where((F.col("move_type") == "outgoing") & F.col("line_id").isNotNull())
    shipped = moves.groupBy("line_id").agg(total("quantity").alias("shipped"))

    posted = unnest(je.where(F.col("state") == "posted"), "lines",
                    ["invoice_line_id", "account_core_type", "debit", "credit"], outer=False)
    posted = posted.where((F.lower("account_core_type") == "income") & F.col("invoice_line_id").isNotNull())
    revenue = F.coalesce("credit", F.lit(0)) - F.coalesce("debit", F.lit(0))
    posted = posted.groupBy("invoice_line_id").agg(total(revenue).alias("posted"))
    invoiced = invoice_lines_for(inv, "out", "sale_line_id").groupBy("line_id", "invoice_line_id").agg(
        total("quantity").alias("quantity"), total("amount").alias("amount"))
    invoiced = invoiced.join(posted, "invoice_line_id", "left").groupBy("line_id").agg(
        total("quantity").alias("invoiced"), total("amount").alias("invoiced_amount"), total("posted").alias("posted_revenue"))

    rows = lines.join(shipped, "line_id", "left").join(invoiced, "line_id", "left")
    rows = rows.withColumns(or_zero("ordered", "shipped", "invoiced", "invoiced_amount", "posted_revenue"))
    return rows.select(
        F.col("id").alias("order_id"), "line_id", "order_date", "channel_name", "product_code", "ordered", "shipped",
        "invoiced", "invoiced_amount", "posted_revenue",
        (F.col("ordered") - F.col("shipped")).cast(AMOUNT).alias("to_ship"),
        (F.col("shipped") - F.col("invoiced")).cast(AMOUNT).alias("to_invoice"),
        (F.col("invoiced_amount") - F.col("posted_revenue")).cast(AMOUNT).alias("to_post"))


def live_purchase_lines(po: DataFrame, p: Params) -> DataFrame:
    """'purchase' lines of period purchase orders that aren't cancelled."""
    lines = unnest(po.where(T.in_period(F.col("purchase_date"), p) & (F.col("state") != "cancel")), "lines",
                   {"id": "line_id", "line_type": "line_type", "product_code": "product_code", "quantity": "ordered",
                    "unit_price": "unit_price", "amount": "amount", "requested_delivery_date": "due"},
                   keep=[F.col("id").alias("po_id"), F.col("number").alias("po_number"), "supplier_name", "purchase_date"], outer=False)
    return lines.where(F.col("line_type") == "purchase").drop("line_type")


def receipts_of_lines(ss: DataFrame) -> DataFrame:
    """Moves from a supplier into storage in done shipments, by the purchase line that they answer."""
    moves = unnest(ss.where(F.col("state") == "done"), "moves",
                   {"order_line_id": "line_id", "quantity": "quantity", "from_location_type": "source", "to_location_type": "target"},
                   keep=["effective_date"], outer=False)
    return moves.where((F.col("source") == "supplier") & (F.col("target") == "storage") & F.col("line_id").isNotNull())


def purchase_three_way_match(po: DataFrame, ss: DataFrame, inv: DataFrame, p: Params) -> DataFrame:
    """Each purchase line with its receipts and vendor invoices, and the first thing that is wrong:
    not billed, billed more than received, billed at another price, or billed less than received."""
    received = receipts_of_lines(ss).groupBy("line_id").agg(total("quantity").alias("received"))
    billed = invoice_lines_for(inv, "in", "purchase_line_id").groupBy("line_id").agg(
        total("quantity").alias("billed"), total("amount").alias("billed_amount"), F.lit(True).alias("has_bill"))
    rows = live_purchase_lines(po, p).join(received, "line_id", "left").join(billed, "line_id", "left")
    rows = rows.withColumns(or_zero("received", "billed", "billed_amount"))
    variance = (F.col("billed_amount") - F.col("billed") * F.col("unit_price")).cast(AMOUNT)
    status = (
        F.when(F.col("has_bill").isNull(), "unbilled")
        .when(F.col("billed") > F.col("received"), "overbilled")
        .when(F.abs("price_variance") > F.lit(PRICE_TOLERANCE).cast("decimal(4,2)"), "price differs")
        .when(F.col("billed") < F.col("received"), "underbilled")
        .otherwise("matched")
    )
    return rows.withColumn("price_variance", variance).select(
        "po_id", "po_number", "line_id", "supplier_name", "product_code", "ordered", "unit_price", "received", "billed",
        "billed_amount", "price_variance", status.alias("match_status"))


def one_spelling(name: Column) -> Column:
    """A supplier's name in lower case with single spaces; NULL if nothing is left."""
    clean = F.lower(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " "))
    return F.when(clean != "", clean)


def supplier_scorecard(po: DataFrame, ss: DataFrame, p: Params) -> DataFrame:
    """Orders, spend, fill rate, punctuality and lead time per supplier over the period.

    Ordered lines and their receipts are stacked and summed together, so neither multiplies the
    other and the nameless supplier groups like any other."""
    lines = live_purchase_lines(po, p).withColumn("supplier", one_spelling(F.col("supplier_name")))
    receipts = receipts_of_lines(ss).where(F.col("effective_date").isNotNull()).join(
        lines.select("line_id", "supplier", "purchase_date", "due"), "line_id")
    on_time = F.when(F.col("due").isNotNull(), (F.col("effective_date") <= F.col("due")).cast("int"))
    received = receipts.select("supplier", F.col("quantity").alias("received"), on_time.alias("on_time"),
                               F.datediff("effective_date", "purchase_date").alias("days"))
    both = lines.select("supplier", "po_id", "ordered", "amount").unionByName(received, allowMissingColumns=True)
    sums = both.groupBy("supplier").agg(
        F.count_distinct("po_id").alias("orders"), total("ordered").alias("ordered_units"), total("amount").alias("ordered_amount"),
        total("received").alias("received_units"), F.avg("on_time").alias("on_time_rate"), F.avg("days").alias("lead_days"))
    return sums.select("supplier", "orders", "ordered_units", "ordered_amount", "received_units",
                       T.ratio(F.col("received_units"), F.col("ordered_units")).alias("fill_rate"), "on_time_rate", "lead_days")


LINKS = {
    # link: (source table, its key, array or None, field; target table, array or None, field)
    "shipments.moves.order_id": ("shipments", "id", "moves", "order_id", "sales_orders", None, "id"),
    "shipments.moves.order_line_id": ("shipments", "id", "moves", "order_line_id", "sales_orders", "lines", "id"),
    "account_invoices.lines.sale_line_id": ("account_invoices", "id", "lines", "sale_line_id", "sales_orders", "lines", "id"),
    "supplier_shipments.moves.order_id": ("supplier_shipments", "id", "moves", "order_id", "purchase_orders", None, "id"),
    "supplier_shipments.moves.order_line_id": ("supplier_shipments", "id", "moves", "order_line_id", "purchase_orders", "lines", "id"),
    "account_invoices.lines.purchase_line_id": ("account_invoices", "id", "lines", "purchase_line_id", "purchase_orders", "lines", "id"),
    "journal_entries.lines.invoice_line_id": ("journal_entries", "number", "lines", "invoice_line_id", "account_invoices", "lines", "id"),
    "sales_orders.lines.product_id": ("sales_orders", "id", "lines", "product_id", "products", None, "id"),
    "inventory_current.product_id": ("inventory_current", "product_id", None, "product_id", "products", None, "id"),
    "inventory_moves.product_id": ("inventory_moves", "id", None, "product_id", "products", None, "id"),
}
#: Extracts that may hold identical copies of a row.
COPIED = ("sales_orders", "inventory_moves")


def link_values(table: DataFrame, name: str, key: str, array: str | None, field: str) -> DataFrame:
    """``source`` (the row's key) and ``value`` for each reference, missing ones included."""
    source = F.col(key).cast("string").alias("source")
    if array is not None:
        dedup = "source" if name in COPIED else None
        return unnest(table.select(source, array), array, {field: "value"}, keep=["source"], outer=False, dedup=dedup)
    rows = table.dropDuplicates([key]) if name in COPIED else table
    return rows.select(source, F.col(field).alias("value"))


def link_rows(tables: dict[str, DataFrame], link: str) -> DataFrame:
    name, key, array, field, _, _, _ = LINKS[link]
    return link_values(tables[name], name, key, array, field).select(F.lit(link).alias("link"), "source", "value")


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """References that point at nothing: ``link``, ``source`` (first column of the referring row) and ``value``."""

    def broken(link: str) -> DataFrame:
        _, _, _, _, target, array, field = LINKS[link]
        known = link_values(tables[target], "", "id", array, field).select("value")
        return link_rows(tables, link).where(F.col("value").isNotNull()).join(known, "value", "left_anti").select("link", "source", "value")

    return reduce(DataFrame.unionByName, map(broken, LINKS))


def link_audit(tables: dict[str, DataFrame], broken: DataFrame) -> DataFrame:
    """Per kind of reference: all, missing and broken ones, and the share of ``broken`` ones among those given."""

    def counted(link: str) -> DataFrame:
        return link_rows(tables, link).agg(F.lit(link).alias("link"), F.count(F.lit(1)).alias("total"), F.count_if(F.col("value").isNull()).alias("unlinked"))

    counts = reduce(DataFrame.unionByName, map(counted, LINKS))
    rows = counts.join(broken.groupBy("link").agg(F.count(F.lit(1)).alias("broken")), "link", "left").fillna(0, ["broken"])
    return rows.withColumn("broken_rate", T.ratio(F.col("broken"), F.col("total") - F.col("unlinked")))
