"""Inventory reports: FIFO aging, stock positions, movements and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import buckets, terms as T
from shelfwise.functions.nested import unnest
from shelfwise.functions.materialize import stored
from shelfwise.functions.running import running_sums
from shelfwise.operators.sales import order_lines
from shelfwise.params import Params, minus_years

NO_RECEIPT_AGE = 10_000_000_000  # age given to stock that has no receipt date
RECEIPT_BLOCK = 1024  # document ids per chunk of one day's receipts in the FIFO running totals


def unique_moves(mov: DataFrame) -> DataFrame:
    """The stock-move log with repeated deliveries of a move id reduced to one row."""
    return mov.dropDuplicates(["id"])


# --- demand and stock positions ---------------------------------------------------------


def demand_velocity(so: DataFrame, p: Params) -> DataFrame:
    """Average daily and weekly demand per product code since the first of this month a year
    ago (no upper bound, every state and line type). Both rates are rounded half away from
    zero; the weekly rate is rounded from the exact daily rate times seven."""
    since = p.month_start.replace(year=p.month_start.year - 1)
    lines = order_lines(so, p, ["order_date"], ["product_code", "quantity"], outer=False, since=since, until=False)
    g = lines.groupBy("product_code").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("total_qty_sold"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    days = (F.datediff(F.col("last_order_date"), F.col("first_order_date")) + 1).cast("int")
    total = F.col("total_qty_sold")
    return g.withColumn("num_days", days).select(
        "product_code", "total_qty_sold", "first_order_date", "last_order_date", "num_days",
        F.round(total / F.col("num_days"), 0).cast("decimal(38,0)").alias("avg_daily_demand"),
        F.round(total * 7 / F.col("num_days"), 0).cast("decimal(38,0)").alias("weekly_demand"),
    )


def current_inventory(cur: DataFrame, mov: DataFrame, p: Params) -> DataFrame:
    """Per (product id, code): snapshot on-hand and available units with pending draft inbound
    and outbound move units. Snapshot and moves are stacked and summed in one aggregation."""
    z = F.lit(0).cast("decimal(18,4)")
    snap = cur.select(
        "product_id", "product_code",
        F.coalesce(F.col("quantity_on_hand"), z).alias("on_hand"),
        F.coalesce(F.col("quantity_available"), z).alias("available"),
        z.alias("inbound"), z.alias("outbound"),
    )
    st, ft, tt = F.col("shipment_type"), F.col("from_location_type"), F.col("to_location_type")
    outbound = (st == "stock.shipment.out") & (tt == "storage") & ft.isin("view", "storage")
    inbound = st.isin("stock.shipment.in", "stock.shipment.internal") & ft.isin("supplier", "storage")
    drafts = unique_moves(mov.where(F.col("state") == "draft")).select(
        "product_id", "product_code", z.alias("on_hand"), z.alias("available"),
        F.when(inbound, F.col("quantity")).alias("inbound"),
        F.when(outbound, F.col("quantity")).alias("outbound"),
    )
    g = snap.unionByName(drafts).groupBy("product_id", "product_code").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,4)").alias(n) for c, n in
          (("on_hand", "quantity_on_hand"), ("available", "quantity_available"),
           ("inbound", "quantity_inbound"), ("outbound", "quantity_outbound"))]
    )
    return g


def move_legs(mov: DataFrame) -> DataFrame:
    """Signed warehouse legs of done moves: +units into ``to_warehouse`` and -units out of
    ``from_warehouse``, only where the move crosses a warehouse boundary."""
    q = F.col("quantity_in_default_uom")
    fw, tw = F.col("from_warehouse"), F.col("to_warehouse")
    leg_in = F.when(tw.isNotNull() & (fw.isNull() | (fw != tw)),
                    F.struct(tw.alias("warehouse_id"), q.alias("units")))
    leg_out = F.when(fw.isNotNull() & (tw.isNull() | (fw != tw)),
                     F.struct(fw.alias("warehouse_id"), (-q).alias("units")))
    legs = mov.select("id", "product_id", "effective_date",
                      F.explode(F.filter(F.array(leg_in, leg_out), lambda x: x.isNotNull())).alias("leg"))
    return legs.select("id", "product_id", "effective_date", "leg.warehouse_id", "leg.units")


def net_stock_movement(mov: DataFrame, p: Params, days: int = 30) -> DataFrame:
    """Per product: done units moved into minus out of warehouses over the ``days`` days ending
    at the latest such movement on or before as_of. A net movement, not a balance."""
    done = mov.where((F.col("state") == "done") & (F.col("effective_date") <= F.lit(p.as_of)))
    latest = move_legs(done).select(F.max("effective_date")).scalar()
    # repeated deliveries are removed from the window only, not from all history
    window = unique_moves(done.where(F.col("effective_date").between(F.date_sub(latest, days), latest)))
    return move_legs(window).groupBy("product_id").agg(F.sum("units").cast("decimal(28,4)").alias("quantity_on_hand"))


def bin_transfers(mov: DataFrame, p: Params) -> DataFrame:
    """Moves between bins of one warehouse: open ones planned in the period and done ones
    effective in the period, largest first."""
    fw, tw = F.col("from_warehouse"), F.col("to_warehouse")
    same = fw.isNotNull() & tw.isNotNull() & (fw == tw)
    zones = ~F.col("from_location_name").contains("input zone") & ~F.col("to_location_name").contains("output zone")
    open_ = (F.col("state") == "assigned") & F.col("effective_date").isNull() & T.in_period(F.col("planned_date"), p)
    done = (F.col("state") == "done") & T.in_period(F.col("effective_date"), p)
    moves = unique_moves(mov.where(same & zones & (open_ | done)))
    return moves.select(
        "id", "product_id", "product_code", "product_name", "state", "quantity", "planned_date",
        "effective_date", "from_warehouse_name", "from_location_name", "to_location_name", "create_user_name",
    ).orderBy(F.col("quantity").desc_nulls_last(), F.col("id").asc_nulls_last())


def available_by_product(cur: DataFrame) -> DataFrame:
    return cur.groupBy("product_id").agg(F.sum("quantity_available").alias("available"))


def listing_cutbacks(prod: DataFrame, cur: DataFrame, p: Params) -> DataFrame:
    """One active channel listing per product and channel (smallest sku, NULL last, then type
    and value) with its inventory cutback in units: value x available units for a
    'percentage' cutback (no division by 100), else the value."""
    listings = unnest(prod, "listings",
                      ["channel_name", "sku", "state", "inventory_level_cutback_type",
                       "inventory_level_cutback_value"], keep=["id", "code"], outer=False)
    active = listings.where(F.col("state") == "active")
    pick = F.min(F.struct(
        F.col("sku").isNull().alias("k1"), F.col("sku").alias("sku"),
        F.col("inventory_level_cutback_type").isNull().alias("k2"),
        F.col("inventory_level_cutback_type").alias("ctype"),
        F.col("inventory_level_cutback_value").isNull().alias("k3"),
        F.col("inventory_level_cutback_value").alias("cvalue"),
    )).alias("pick")
    one = active.groupBy("id", "code", "channel_name").agg(pick)
    avail = available_by_product(cur).withColumnRenamed("product_id", "id")
    joined = one.join(avail, "id", "left")
    value = F.col("pick.cvalue")
    cut = F.when(F.col("pick.ctype") == "percentage", value * F.coalesce(F.col("available"), F.lit(0))).otherwise(value)
    return joined.select("id", "code", "channel_name", F.col("pick.sku").alias("listing_sku"),
                         F.col("pick.ctype").alias("inventory_level_cutback_type"),
                         cut.cast("decimal(28,4)").alias("cutback_value"))


# --- FIFO aging ------------------------------------------------------------------------


def receipts(ss: DataFrame, mo: DataFrame, xfer: DataFrame | None, p: Params) -> DataFrame:
    """Stock receipts: done supplier shipments (supplier to storage, linked to an order) and
    done manufacturing output (production to storage) created in the period, plus, when
    ``xfer`` is given, every done internal transfer with no cost. Equal rows of one document
    are merged."""
    cols = ["source_document", "doc_id", "number", "receipt_date", "product_code", "warehouse_code",
            "warehouse_id", "cost_price", "quantity"]
    created = T.utc_date_between(F.col("create_date"), p.period_start, p.period_end)
    sup = unnest(ss.where((F.col("state") == "done") & created), "moves",
                 ["product_code", "cost_price", "quantity", "from_location_type", "to_location_type", "order_id"],
                 keep=["id", "number", "effective_date", "warehouse_code", "warehouse_id"], outer=False)
    sup = sup.where((F.col("from_location_type") == "supplier") & (F.col("to_location_type") == "storage")
                    & F.col("order_id").isNotNull())
    sup = sup.select(F.lit("supplier_shipment").alias("source_document"), F.col("id").alias("doc_id"), "number",
                     F.col("effective_date").alias("receipt_date"), "product_code", "warehouse_code", "warehouse_id",
                     "cost_price", "quantity")
    made = unnest(mo.where((F.col("state") == "done") & created), "moves",
                  ["product_code", "cost_price", "quantity", "from_location_type", "to_location_type"],
                  keep=["id", "number", "effective_date", "warehouse_code", "warehouse_id"], outer=False)
    made = made.where((F.col("from_location_type") == "production") & (F.col("to_location_type") == "storage"))
    made = made.select(F.lit("manufacturing_order").alias("source_document"), F.col("id").alias("doc_id"), "number",
                       F.col("effective_date").alias("receipt_date"), "product_code", "warehouse_code",
                       "warehouse_id", "cost_price", "quantity")
    out = sup.unionByName(made)
    if xfer is not None:
        moved = unnest(xfer.where(F.col("state") == "done"), "lines", ["product_code", "quantity"],
                       keep=["id", "number", "effective_date", "to_warehouse_code", "to_warehouse_id"], outer=False)
        moved = moved.select(F.lit("internal_shipment").alias("source_document"), F.col("id").alias("doc_id"),
                             "number", F.col("effective_date").alias("receipt_date"), "product_code",
                             F.col("to_warehouse_code").alias("warehouse_code"),
                             F.col("to_warehouse_id").alias("warehouse_id"),
                             F.lit(None).cast("decimal(18,4)").alias("cost_price"), "quantity")
        out = out.unionByName(moved)
    return out.select(*cols).distinct()


def stock_by_warehouse(cur: DataFrame) -> DataFrame:
    """On-hand units per product code and warehouse code; a pair delivered twice is summed."""
    return cur.groupBy("product_code", "warehouse_code").agg(
        F.sum("quantity_on_hand").alias("quantity_on_hand"),
        F.max("warehouse").alias("warehouse_name"),
        F.max("warehouse_id").alias("stock_warehouse_id"),
    )


def product_costs(prod: DataFrame) -> DataFrame:
    """Mean catalogue cost and any-active flag per product code (codes can be shared)."""
    costs = unnest(prod, "costs", ["cost"], keep=["code", "active"])
    return costs.groupBy(F.col("code").alias("product_code")).agg(
        F.avg("cost").alias("product_default_cost"), F.max("active").alias("active"))


def fifo_layers(rcpt: DataFrame, stock: DataFrame, costs: DataFrame, p: Params) -> DataFrame:
    """FIFO layers per product and warehouse.

    Receipts are numbered oldest first (date, then document id); ``sold`` is the largest
    running total minus the units on hand. Layers whose running total is within ``sold`` are
    used up (rank 0, NULL units); the first remaining layer (rank 1) keeps
    ``running_total - sold`` (so it also takes any excess of stock over receipts) and later
    ones keep their units, ranked on from the first by sequence. Stock with no receipt keeps
    its own units. Value uses the mean catalogue cost, or the receipt cost when that is 0 or
    unknown.

    The running totals are chunked (:func:`shelfwise.functions.running.running_sums`) and the
    per-product figures (peak running total, first remaining layer) are grouped aggregates
    joined back, so no task holds all receipts of one product and warehouse.
    """
    keys = ["product_code", "warehouse_code"]
    with_stock = rcpt.join(stock, keys, "left")
    lonely = stock.join(rcpt.select(*keys).distinct(), keys, "left_anti")
    for name, dtype in rcpt.dtypes:
        if name not in keys:
            lonely = lonely.withColumn(name, F.lit(None).cast(dtype))
    base = with_stock.unionByName(lonely.select(*with_stock.columns))
    base = base.withColumn("warehouse_id", F.coalesce(F.col("stock_warehouse_id"), F.col("warehouse_id"))).drop(
        "stock_warehouse_id")
    base = stored(base.join(costs, "product_code", "left"))

    order = [F.col("receipt_date").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
             F.col("quantity").asc_nulls_first(), F.col("cost_price").asc_nulls_first()]
    # Chunks of a product and warehouse follow the receipt order (day, then a block of document
    # ids), so a product received every day spreads its running totals over many tasks.
    chunks = {"__day": F.col("receipt_date"), "__block": F.floor(F.col("doc_id") / F.lit(RECEIPT_BLOCK))}
    qty0 = F.coalesce(F.col("quantity"), F.lit(0))
    run = running_sums(base, keys, order, chunks, {"sequence": F.lit(1), "running_total": qty0})
    run = run.withColumn("sequence", F.col("sequence").cast("int")).withColumn("__key", F.struct(*keys))
    peak = run.groupBy("__key").agg(F.max("running_total").alias("__peak"))
    run = run.join(peak, "__key").withColumn(
        "sold", F.col("__peak") - F.coalesce(F.col("quantity_on_hand"), F.lit(0)))
    remaining = F.col("running_total") > F.col("sold")
    first = run.where(remaining).groupBy("__key").agg(F.min("sequence").alias("__first"))
    layered = run.join(first, "__key", "left").withColumn(
        "rnk", F.when(remaining, F.col("sequence") - F.col("__first") + 1).otherwise(F.lit(0)))
    final_q = (
        F.when(F.col("doc_id").isNull() & (F.col("quantity_on_hand") > 0), F.col("quantity_on_hand"))
        .when(F.col("rnk") == 0, F.lit(None))
        .when(F.col("rnk") == 1, F.col("running_total") - F.col("sold"))
        .otherwise(F.col("quantity"))
    )
    unit_cost = F.coalesce(F.when(F.col("product_default_cost") != 0, F.col("product_default_cost")),
                           F.col("cost_price"))
    age = F.when(F.col("receipt_date").isNull(), F.lit(NO_RECEIPT_AGE)).otherwise(
        F.datediff(F.lit(p.as_of), F.col("receipt_date")).cast("long"))
    out = layered.withColumn("final_quantity", final_q.cast("decimal(28,4)")) \
        .withColumn("final_value", (unit_cost * F.col("final_quantity")).cast("decimal(38,8)")) \
        .withColumn("aging", age)
    scheme_cols = []
    for width, cap in buckets.STOCK_AGE_SCHEMES:
        no_date = F.col("receipt_date").isNull()
        scheme_cols.append(F.when(no_date, F.lit("N/A")).otherwise(
            buckets.bucket_label(F.col("aging"), width, cap)).alias(f"aging_{width}"))
        scheme_cols.append(F.when(no_date, F.lit(cap // width)).otherwise(
            buckets.bucket_key(F.col("aging"), width, cap)).cast("int").alias(f"aging_{width}_sort"))
    return out.select(
        "source_document", "doc_id", "number", "receipt_date", "product_code", "warehouse_code", "warehouse_id",
        "warehouse_name", "active", "cost_price", "quantity", "quantity_on_hand", "product_default_cost",
        "sequence", "running_total", "sold", "rnk", "final_quantity", "final_value", "aging", *scheme_cols,
    )


def warehouse_aging(ss: DataFrame, mo: DataFrame, xfer: DataFrame, cur: DataFrame, prod: DataFrame,
                    p: Params) -> DataFrame:
    """FIFO layers of on-hand stock per product and warehouse, transfers counted as receipts."""
    return fifo_layers(stored(receipts(ss, mo, xfer, p)), stock_by_warehouse(cur), product_costs(prod), p)


def moved_stock(rcpt: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock adjusted for warehouses that never received the product.

    Positive stock held where the product has no receipt moves to the warehouse of its
    latest receipt (by date, then document id), which then holds max(own stock, 0) plus that
    sum; stock rows without receipts drop to 0 unless the product has no receipts anywhere.
    Per-product figures are grouped aggregates, so no window spans a product's rows.
    """
    keys = ["product_code", "warehouse_code"]
    pairs = rcpt.select(*keys).distinct().withColumn("__has_receipt", F.lit(True))
    flagged = stock.join(pairs, keys, "left")
    no_rcpt = F.col("__has_receipt").isNull()
    moved = flagged.where(no_rcpt & (F.col("quantity_on_hand") > 0)).groupBy("product_code").agg(
        F.sum("quantity_on_hand").alias("__moved"))
    latest = rcpt.groupBy("product_code").agg(
        F.max(F.struct(F.col("receipt_date"), F.col("doc_id"), F.col("warehouse_code"))).alias("__latest"))
    adj = flagged.join(moved, "product_code", "left").join(latest, "product_code", "left")
    target = (F.col("warehouse_code") == F.col("__latest.warehouse_code")) & (F.col("__moved") > 0)
    on_hand = (
        F.when(no_rcpt & F.col("__latest").isNotNull(), F.lit(0))
        .when(target, F.greatest(F.coalesce(F.col("quantity_on_hand"), F.lit(0)), F.lit(0)) + F.col("__moved"))
        .otherwise(F.col("quantity_on_hand"))
    )
    held = adj.select(*keys, on_hand.cast("decimal(28,4)").alias("quantity_on_hand"), "warehouse_name",
                      "stock_warehouse_id")
    # The receiving warehouse may hold no stock row at all; give it one.
    missing = (latest.join(moved, "product_code").where(F.col("__moved") > 0)
               .select("product_code", F.col("__latest.warehouse_code").alias("warehouse_code"), "__moved")
               .join(stock.select(*keys), keys, "left_anti"))
    extra = missing.select(*keys, F.col("__moved").cast("decimal(28,4)").alias("quantity_on_hand"),
                           F.lit(None).cast("string").alias("warehouse_name"),
                           F.lit(None).cast("bigint").alias("stock_warehouse_id"))
    return held.unionByName(extra)


def inventory_aging(ss: DataFrame, mo: DataFrame, cur: DataFrame, prod: DataFrame, p: Params) -> DataFrame:
    """FIFO aging without transfers, after moving stock held where nothing was received to
    the product's latest receiving warehouse."""
    rcpt = stored(receipts(ss, mo, None, p))
    stock = moved_stock(rcpt, stock_by_warehouse(cur))
    return fifo_layers(rcpt, stock, product_costs(prod), p)


def aging_bands(layers: DataFrame, by_warehouse: bool = True) -> DataFrame:
    """Positive remaining FIFO units in 0-90, 91-180, 181-360 and over-360-day bands."""
    q, a = F.col("final_quantity"), F.col("aging")
    pos = q > 0
    keys = ["product_code", "warehouse_code"] if by_warehouse else ["product_code"]
    return layers.groupBy(*keys).agg(
        T.sum_if(pos & (a <= 90), q).alias("units_0_90"),
        T.sum_if(pos & (a > 90) & (a <= 180), q).alias("units_91_180"),
        T.sum_if(pos & (a > 180) & (a <= 360), q).alias("units_181_360"),
        T.sum_if(pos & (a > 360), q).alias("units_over_360"),
        T.sum_if(pos, q).alias("units_total"),
    )


# --- cost of goods ---------------------------------------------------------------------

UNIT_BLOCK = 1000  # units of a product that one group of the cost join covers


def unit_blocks(rows: DataFrame) -> DataFrame:
    """Rows over units ``first`` to ``last`` of a product, cut where a block of units ends."""
    block = F.explode(F.sequence(F.floor(F.col("first") / UNIT_BLOCK).cast("long"), F.ceil(F.col("last") / UNIT_BLOCK).cast("long") - 1)).alias("block")
    cut = rows.select("*", block)
    return cut.withColumns({"first": F.greatest("first", F.col("block") * UNIT_BLOCK), "last": F.least("last", (F.col("block") + 1) * UNIT_BLOCK)})


def fifo_cost_of_goods(shp: DataFrame, ss: DataFrame, mo: DataFrame, p: Params) -> DataFrame:
    """What the goods of each shipment cost when they were received, first in first out.

    Units of a product are numbered in the order of receipt, and again in the order of shipping; unit n
    shipped is unit n received. Receipts and shipments are matched within blocks of numbers, so a
    hot product spreads over many groups."""
    def usable(moves: DataFrame) -> DataFrame:
        return moves.where(F.col("product_code").isNotNull() & (F.col("quantity") > 0))

    fields = ["product_code", "quantity", "cost_price", "from_location_type", "to_location_type"]
    until = (F.col("state") == "done") & (F.col("effective_date") <= F.lit(p.as_of))
    bought = unnest(ss.where(until), "moves", [*fields, "order_id"], keep=["effective_date"], outer=False)
    bought = bought.where((F.col("from_location_type") == "supplier") & F.col("order_id").isNotNull()).drop("order_id")
    made = unnest(mo.where(until), "moves", fields, keep=["effective_date"], outer=False).where(F.col("from_location_type") == "production")
    received = usable(bought.unionByName(made).where(F.col("to_location_type") == "storage"))
    priced = F.when(F.col("cost_price").isNotNull(), F.col("quantity"))
    layers = received.groupBy("product_code", "effective_date").agg(
        F.sum("quantity").alias("units"), (F.sum(priced * F.col("cost_price")).cast("double") / F.sum(priced).cast("double")).alias("unit_cost"))
    layers = running_sums(layers, ["product_code"], [F.col("effective_date")], {"__month": F.trunc("effective_date", "month")}, {"last": F.col("units")})
    layers = unit_blocks(layers.withColumn("first", F.col("last") - F.col("units")))

    shipped = shp.where((F.col("state") == "done") & (F.col("shipped_at") < F.lit(T.utc_day_instants(p.as_of + dt.timedelta(days=1)))))
    moves = usable(unnest(shipped, "moves", ["move_type", "product_code", "quantity", "unit_price"],
                          keep=[F.col("id").alias("shipment_id"), "shipped_at"], outer=False).where(F.col("move_type") == "outgoing"))
    issues = moves.groupBy("shipment_id", "product_code", "shipped_at").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("units"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast("decimal(38,8)").alias("revenue"))
    issues = stored(running_sums(issues, ["product_code"], [F.col("shipped_at"), F.col("shipment_id")], {"__day": T.utc_date(F.col("shipped_at"))}, {"last": F.col("units")}))
    wanted = unit_blocks(issues.select("shipment_id", "product_code", "last", (F.col("last") - F.col("units")).alias("first")))

    held = layers.where(F.col("unit_cost").isNotNull()).select("product_code", "block", "unit_cost", F.col("first").alias("from"), F.col("last").alias("to"))
    both = F.least("last", "to") - F.greatest("first", "from")
    costs = wanted.join(held, ["product_code", "block"]).withColumn("both", both).where("both > 0").groupBy("shipment_id", "product_code").agg(
        F.sum(F.col("both").cast("double") * F.col("unit_cost")).alias("cost"), F.sum("both").alias("costed"))
    return issues.join(costs, ["shipment_id", "product_code"], "left").select(
        "shipment_id", "product_code", "shipped_at", "units", "revenue", F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (F.col("units") - F.coalesce("costed", F.lit(0))).cast("decimal(28,4)").alias("uncosted_units"))


# --- stock overview -----------------------------------------------------------------


def inventory_overview(cur: DataFrame, mov: DataFrame, so: DataFrame, p: Params,
                       with_demand: bool = True) -> DataFrame:
    """Per product id, code and warehouse name: snapshot stock, reserved and assigned move
    units, done sale units over the last year and 30 days, net sales (done sale untaxed minus
    non-cancelled return untaxed, returns taken as stored) and demand velocity. The three
    sources are stacked and summed in one aggregation on the shared key."""
    keys = ["product_id", "product_code", "warehouse_name"]
    d = "decimal(18,4)"
    z = F.lit(None).cast(d)
    measures = ["on_hand", "available", "inbound", "outbound", "reserved", "assigned_to_storage",
                "units_1y", "units_30d", "net_sales"]

    def frame(df, **vals):
        return df.select(*[vals.get(k, F.col(k)).alias(k) if k in vals else F.col(k) for k in keys],
                         *[vals.get(m, z).cast(d).alias(m) for m in measures])

    snap = frame(cur, warehouse_name=F.col("warehouse"), on_hand=F.col("quantity_on_hand"),
                 available=F.col("quantity_available"), inbound=F.col("quantity_inbound"),
                 outbound=F.col("quantity_outbound"))
    assigned = unique_moves(mov.where(F.col("state") == "assigned"))
    res = frame(assigned, warehouse_name=F.col("from_warehouse_name"),
                reserved=F.when(F.col("to_location_name") == "Reserved Inventory", F.col("quantity")),
                assigned_to_storage=F.when(F.col("to_location_type") == "storage", F.col("quantity")))
    year_ago = minus_years(p.as_of, 1)
    lines = order_lines(so, p, ["order_date", "state", "warehouse_name"],
                        ["product_id", "product_code", "line_type", "quantity", "untaxed_amount_cpny_ccy_cache"],
                        outer=False, since=year_ago)
    done_sale = (F.col("state") == "done") & (F.col("line_type") == "sale")
    live_return = (F.col("line_type") == "return") & ~F.col("state").eqNullSafe("cancel")
    untaxed = F.col("untaxed_amount_cpny_ccy_cache")
    sales = frame(lines,
                  units_1y=F.when(done_sale, F.col("quantity")),
                  units_30d=F.when(done_sale & (F.col("order_date") >= F.lit(p.as_of - dt.timedelta(days=30))),
                                   F.col("quantity")),
                  net_sales=F.when(done_sale, untaxed).when(live_return, -untaxed))
    g = snap.unionByName(res).unionByName(sales).groupBy(*keys).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(28,4)").alias(m) for m in measures])
    if not with_demand:
        return g
    demand = demand_velocity(so, p).select("product_code", "avg_daily_demand", "weekly_demand")
    return g.join(demand, "product_code", "left").select(*keys, *measures, "avg_daily_demand", "weekly_demand")
