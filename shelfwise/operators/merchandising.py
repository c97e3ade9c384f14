"""Per-product merchandising tables: key results, the buildable item master and product
performance.

Each table starts from one row per product (or product and cost) and left-joins
per-product aggregates computed separately on their own keys: stock from the
snapshot, open purchases, open orders, sales, aging bands and receipts. Every
aggregate is grouped before the join, so each join meets at most one row per
key on the aggregate side and the product side is never multiplied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import terms as T
from shelfwise.functions.nested import unnest
from shelfwise.functions.text import trim_ws
from shelfwise.operators import catalog as C
from shelfwise.operators import inventory as I
from shelfwise.operators import purchasing as P
from shelfwise.operators.sales import order_lines
from shelfwise.params import Params, minus_years

OPEN_PO_STATES = ("confirmed", "processing")


def stock_by_product(cur: DataFrame) -> DataFrame:
    return cur.groupBy("product_id").agg(
        F.sum("quantity_on_hand").cast("decimal(28,4)").alias("on_hand"),
        F.sum("quantity_available").cast("decimal(28,4)").alias("available"))


def with_stock(rows: DataFrame, prod: DataFrame, cur: DataFrame, product_id: str, code: str) -> DataFrame:
    """``rows`` with on-hand and available units of all products that share the row's trimmed code,
    active or not; a row without a code has its own product's units."""
    stock = stock_by_product(cur)
    codes = prod.select(F.col("id").alias("product_id"), trim_ws(F.col("code")).alias(code)).distinct()
    shared = codes.where(F.col(code).isNotNull()).join(stock, "product_id").groupBy(code).agg(F.struct(
        *[F.sum(c).cast("decimal(28,4)").alias(c) for c in ("on_hand", "available")]).alias("shared_stock"))
    own = stock.select(F.col("product_id").alias(product_id), F.struct("on_hand", "available").alias("own_stock"))
    units = F.when(F.col(code).isNull(), F.col("own_stock")).otherwise(F.col("shared_stock"))
    return (rows.join(own, product_id, "left").join(shared, code, "left")
            .withColumns({c: units[c] for c in ("on_hand", "available")}).drop("own_stock", "shared_stock"))


def open_purchases(po: DataFrame) -> DataFrame:
    """Units and amount on purchase lines of confirmed or processing purchase orders, per trimmed code."""
    lines = unnest(po.where(F.col("state").isin(*OPEN_PO_STATES)), "lines",
                   ["line_type", "product_code", "quantity", "amount"], outer=False)
    lines = lines.where((F.col("line_type") == "purchase") & F.col("product_code").isNotNull())
    return lines.groupBy(trim_ws(F.col("product_code")).alias("product_code")).agg(
        F.sum("quantity").cast("decimal(28,4)").alias("open_po_units"),
        F.sum("amount").cast("decimal(28,4)").alias("open_po_amount"))


def sales_to_date(so: DataFrame, p: Params) -> DataFrame:
    """Per trimmed product code over the period: processing order units and gross, live sale gross without
    the shipping text, and year-, prior-year-, month- and prior-month-to-date gross over every
    state and line type."""
    lines = order_lines(so, p, ["order_date", "state"], ["line_type", "product_code", "quantity", "list_price"],
                        outer=False)
    d, q, lp = F.col("order_date"), F.col("quantity"), F.col("list_price")
    gross = T.gross(q, lp)
    year_start = p.as_of.replace(month=1, day=1)
    prior_year_start = year_start.replace(year=year_start.year - 1)
    prior_as_of = minus_years(p.as_of, 1)
    prior_month_start = prior_as_of.replace(day=1)
    open_sale = (F.col("state") == "processing") & (F.col("line_type") == "sale")
    sold = (F.col("line_type") == "sale") & T.live(F.col("state")) & T.goods(F.col("product_code"), p)
    return lines.where(F.col("product_code").isNotNull()).groupBy(trim_ws(F.col("product_code")).alias("product_code")).agg(
        T.sum_if(open_sale, q).alias("open_order_units"),
        T.sum_if(open_sale, gross).alias("open_order_gross"),
        T.sum_if(sold, gross).alias("total_sales"),
        T.sum_if(d.between(F.lit(year_start), F.lit(p.as_of)), gross).alias("ytd_sales"),
        T.sum_if(d.between(F.lit(prior_year_start), F.lit(prior_as_of)), gross).alias("prior_ytd_sales"),
        T.sum_if(d.between(F.lit(p.month_start), F.lit(p.as_of)), gross).alias("mtd_sales"),
        T.sum_if(d.between(F.lit(prior_month_start), F.lit(prior_as_of)), gross).alias("prior_mtd_sales"))


def product_key_results(prod: DataFrame, so: DataFrame, cur: DataFrame, po: DataFrame, p: Params) -> DataFrame:
    """Per code-resolved product and distinct cost: stock units and value at that cost, open
    purchase units and amount, open order units and gross, total and period-to-date sales, and
    the product's attribute slots. Units, purchases and sales are those of the whole code, so each
    row of a code repeats them."""
    base = C.product_dim_dedup_ids(prod).select("id", "trimmed_code", "variant_name", "category_name",
                                                "brand_name", "active", "cost").distinct()
    rows = (with_stock(base, prod, cur, "id", "trimmed_code")
            .join(open_purchases(po).withColumnRenamed("product_code", "trimmed_code"), "trimmed_code", "left")
            .join(sales_to_date(so, p).withColumnRenamed("product_code", "trimmed_code"), "trimmed_code", "left")
            .join(C.product_attribute_slots(prod), "id", "left"))
    zero = F.lit(0).cast("decimal(28,4)")
    measures = ["open_po_units", "open_po_amount", "open_order_units", "open_order_gross", "total_sales",
                "ytd_sales", "prior_ytd_sales", "mtd_sales", "prior_mtd_sales"]
    return rows.select(
        "id", "trimmed_code", "variant_name", "category_name", "brand_name", "active", "cost",
        F.coalesce("on_hand", zero).alias("on_hand"), F.coalesce("available", zero).alias("available"),
        (F.coalesce("on_hand", zero) * F.col("cost")).cast("decimal(38,8)").alias("stock_value"),
        *[F.coalesce(m, zero).alias(m) for m in measures],
        *[c for c in rows.columns if c.startswith("attribute_")], "all_attributes")


def received_units(ss: DataFrame) -> DataFrame:
    """Per trimmed product code: units received from suppliers, in all and by the latest move."""
    moves = unnest(ss.where(F.col("state") == "done"), "moves",
                   {"state": "move_state", "product_code": "product_code", "quantity_in_default_uom": "quantity",
                    "effective_date": "moved_on", "from_location_type": "source"}, outer=False)
    done = moves.where((F.col("move_state") == "done") & (F.col("source") == "supplier") & F.col("product_code").isNotNull())
    return done.groupBy(trim_ws(F.col("product_code")).alias("product_code")).agg(
        F.max(F.struct("moved_on", "quantity"))["quantity"].alias("last_received"), F.sum("quantity").alias("ltd_received"))


def channel_cutbacks(prod: DataFrame) -> DataFrame:
    """Per trimmed code: 'channel: value' of each distinct inventory cutback on active products' listings."""
    listings = unnest(prod.where("active"), "listings", {"channel_name": "channel", "inventory_level_cutback_value": "value"},
                      keep=[trim_ws(F.col("code")).alias("product_code")], outer=False)
    listings = listings.where("product_code IS NOT NULL AND channel IS NOT NULL AND value IS NOT NULL")
    plain = F.regexp_replace(F.col("value").cast("string"), r"\.?0+$", "")
    pairs = listings.groupBy("product_code").agg(F.array_sort(F.collect_set(F.struct("channel", "value", F.concat("channel", F.lit(": "), plain).alias("text")))).alias("pairs"))
    return pairs.select("product_code", F.array_join("pairs.text", ", ").alias("channel_cutback"))


def item_master(prod: DataFrame, sup: DataFrame, ss: DataFrame, mo: DataFrame, cur: DataFrame, po: DataFrame, p: Params,
                layers: DataFrame | None = None) -> DataFrame:
    """The buildable item master, one row per trimmed product code: supplier, stock status, channel
    cutbacks, stock by age, and units in stock, on order and received, each also at the code's largest
    list price and cost. Figures without any row behind them are NULL.

    ``layers`` are the FIFO layers of :func:`shelfwise.operators.inventory.inventory_aging`, if at hand.
    """
    code = trim_ws(F.col("code")).alias("product_code")
    prices = prod.select(code, "active", "create_date", F.array_max("list_prices.list_price").alias("list_price"), F.array_max("costs.cost").alias("cost"))
    master = prices.where("product_code IS NOT NULL").groupBy("product_code").agg(
        F.coalesce(F.max("active"), F.lit(False)).alias("active"), T.utc_date(F.min("create_date")).alias("launch_date"),
        F.max("list_price").alias("list_price"), F.max("cost").alias("cost"))

    def per_code(df: DataFrame, *sums) -> DataFrame:
        own = trim_ws(F.col("product_code")).alias("product_code")
        return df.where(F.col("product_code").isNotNull()).groupBy(own).agg(*sums)

    stock_units = ["quantity_on_hand", "quantity_available", "quantity_outbound", "quantity_inbound"]
    stock = per_code(cur, *[F.sum(c).alias(c) for c in stock_units])
    orders = unnest(po.where(F.col("state").isin(*OPEN_PO_STATES)), "lines", ["line_type", "product_code", "quantity", "unit_price"], outer=False)
    orders = per_code(orders.where(F.col("line_type") == "purchase"), F.sum("quantity").alias("on_order"),
                      F.sum(F.col("quantity") * F.col("unit_price")).alias("on_order_value"))
    suppliers = P.supplier_ranking(sup.withColumn("product_code", trim_ws(F.col("product_code")))).drop("primary_supplier")
    layers = I.inventory_aging(ss, mo, cur, prod, p) if layers is None else layers
    bands = I.aging_bands(layers.withColumn("product_code", trim_ws(F.col("product_code"))), by_warehouse=False)

    rows = master
    for more in (suppliers, channel_cutbacks(prod), bands, stock, orders, received_units(ss)):
        rows = rows.join(more, "product_code", "left")
    status = F.when(F.col("quantity_available") <= 0, "Out of Stock").otherwise("In Stock")

    def valued(units: str, cost: F.Column | None = None) -> list[F.Column]:
        amount = F.col(units).cast("decimal(28,4)")
        values = {"retail": F.col("list_price") * amount, "cost": F.col("cost") * amount if cost is None else cost}
        return [amount.alias(units), *[v.cast("decimal(38,4)").alias(f"{units}_{n}") for n, v in values.items()]]

    return rows.select(
        "product_code", "active", "launch_date", "supplier", "moq", status.alias("stock_status"), "channel_cutback",
        *[F.col(f"units_{band}").alias(f"days_{band}") for band in ("0_90", "91_180", "181_360", "over_360")],
        *[c for units in stock_units for c in valued(units)], *valued("on_order", F.col("on_order_value")),
        *valued("last_received"), *valued("ltd_received"))


def product_last_prices(prod: DataFrame, inv: DataFrame, po: DataFrame, ss: DataFrame, p: Params) -> DataFrame:
    """Merchandise products with each of their costs, list prices and attributes, and the code's last price
    on a vendor invoice and on a receipt (of the latest purchase order)."""
    fields = ["variant_name", "template_name", "template_code", "category_name", "brand_name", "product_type", "active", "sellable",
              "manufacturable", "purchasable", "hs_code", "create_date", "fulfil_strategy", "consumable", "length"]
    attribute = F.explode_outer(F.arrays_zip(F.col("attributes.attribute_name").alias("attribute_name"), F.col("attributes.value").alias("value")))
    rows = prod.where(T.merch(F.col("category_root_name"), p)).select("id", F.col("code").alias("product_code"), *fields, "costs", "list_prices", "attributes")
    rows = rows.select("*", F.explode_outer("costs.cost").alias("cost_price")).select("*", F.explode_outer("list_prices.list_price").alias("list_price"))
    rows = rows.select("*", attribute.alias("attribute"))
    rows = rows.select("id", "product_code", *fields, "cost_price", "list_price", "attribute.attribute_name", "attribute.value").distinct()

    def latest(lines: DataFrame, date: str, name: str) -> DataFrame:
        return lines.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(F.max(F.struct(date, "unit_price"))["unit_price"].alias(name))

    bills = unnest(inv.where((F.col("invoice_type") == "in") & (F.col("state") != "cancel")), "lines", ["product_code", "unit_price"],
                   keep=["invoice_date"], outer=False)
    moves = unnest(ss, "moves", {"state": "state", "order_line_id": "po_line_id", "unit_price": "unit_price", "effective_date": "moved_on",
                                 "from_location_type": "source", "to_location_type": "target"}, outer=False)
    moves = moves.where("state = 'done' AND source = 'supplier' AND target = 'storage' AND moved_on IS NOT NULL")
    lines = P.po_line_index(po).where(F.col("po_state").isin(*P.PO_LIVE_STATES) & F.col("purchase_date").isNotNull() & F.col("po_unit_price").isNotNull())
    paid = moves.join(lines.select("po_line_id", "purchase_date", F.col("po_product_code").alias("product_code")), "po_line_id")
    return (rows.join(latest(paid, "purchase_date", "lr_po_price"), "product_code", "left")
            .join(latest(bills.where(F.col("unit_price").isNotNull()), "invoice_date", "lr_invoice_price"), "product_code", "left")
            .select(*rows.columns, "lr_po_price", "lr_invoice_price"))


def replenishment_plan(prod: DataFrame, so: DataFrame, po: DataFrame, ss: DataFrame, cur: DataFrame, sup: DataFrame, p: Params) -> DataFrame:
    """What to reorder: stock and open purchases against what sells during the supplier's lead time and a
    week more, for each trimmed code with an active, purchasable product. Divisions are exact."""
    codes = prod.where("active AND purchasable AND code IS NOT NULL").select(trim_ws(F.col("code")).alias("product_code")).distinct()
    own = trim_ws(F.col("product_code")).alias("product_code")
    lines = order_lines(so, p, ["state"], ["line_type", "product_code", "quantity"], outer=False, since=p.as_of - dt.timedelta(days=89))
    sold = lines.where((F.col("line_type") == "sale") & T.live(F.col("state"))).groupBy(own).agg(F.sum("quantity").alias("units_90d"))

    arrivals = unnest(ss.where((F.col("state") != "cancel") & (F.col("effective_date") <= F.lit(p.as_of))), "moves", {"order_line_id": "po_line_id"},
                      keep=["effective_date"], outer=False)
    lead = arrivals.join(P.po_line_index(po).select("po_line_id", "purchase_date", F.col("po_product_code").alias("product_code")), "po_line_id")
    days = F.datediff("effective_date", "purchase_date")
    lead = lead.groupBy(own).agg(F.sum(days).alias("s"), F.count(days).alias("n"))
    hundredths = F.col("s") * 200 + F.col("n")  # of a day, doubled and raised by half before the division
    mean = F.call_function("div", hundredths - F.pmod(hundredths, F.col("n") * 2), F.col("n") * 2)
    lead = lead.where("n > 0").select("product_code", mean.alias("hundredths"))

    stock = cur.groupBy(own).agg(F.sum("quantity_available").alias("available"))
    offers = P.supplier_ranking(sup.withColumn("product_code", own)).select("product_code", "primary_supplier", "moq")
    rows = codes
    for more in (sold, lead, stock, open_purchases(po), offers):
        rows = rows.join(more, "product_code", "left")
    units = {"units_90d": "units_90d", "available": "available", "on_order": "open_po_units"}
    rows = rows.withColumns({n: F.coalesce(c, F.lit(0)).cast("decimal(28,4)") for n, c in units.items()})
    # units are ten-thousandths and days hundredths, so this is a whole number of 1 / 90,000,000 units
    need = (F.col("units_90d") * 10_000).cast("decimal(25,0)") * (F.col("hundredths") + 700).cast("decimal(12,0)")
    whole = F.lit(90_000_000).cast("decimal(38,0)")
    point = F.call_function("div", need - F.pmod(need, whole), whole) + F.when(F.pmod(need, whole) > 0, 1).otherwise(0)
    rows = rows.withColumn("reorder_point", F.when(F.col("units_90d") != 0, point).cast("decimal(28,0)"))
    lacking = F.col("reorder_point") - F.col("available") - F.col("on_order")
    suggested = F.when(lacking > 0, F.greatest(lacking, "moq")).when(lacking <= 0, 0)
    return rows.select("product_code", "units_90d", (F.col("hundredths").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("lead_days"), "reorder_point",
                       "available", "on_order", "primary_supplier", "moq", suggested.cast("decimal(28,4)").alias("suggested_units"))
