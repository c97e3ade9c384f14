"""Sales and merchandising reports over ``sales_orders``.

Every report filters the order headers on ``order_date`` before anything
else (the filter reaches the Parquet scan), keeps one copy of orders that
were delivered more than once, and only then flattens the lines it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import buckets, terms
from shelfwise.functions.joins import keep_all_left
from shelfwise.functions.materialize import stored
from shelfwise.functions.nested import only, unnest
from shelfwise.params import Params, minus_years

T = terms

LINE_MONEY = ("quantity", "list_price", "unit_price")
MEASURED = ("line_type", "product_code", *LINE_MONEY, "cost_price_cpny_ccy_cache", "gross_profit_cpny_ccy_cache")


def order_lines(
    so: DataFrame,
    p: Params,
    header: list[str],
    fields: list[str] | dict[str, str],
    outer: bool = True,
    since=None,
    until=None,
    dedup: bool = True,
) -> DataFrame:
    """Lines of orders dated in [since, until] (default: the period; False: no bound), one copy per order id."""
    since = p.period_start if since is None else since
    cond = F.lit(True) if since is False else F.col("order_date") >= F.lit(since)
    if until is not False:
        cond = cond & (F.col("order_date") <= F.lit(p.period_end if until is None else until))
    keep = list(dict.fromkeys(["id", *header]))
    lines = unnest(so.where(cond), "lines", fields, keep=keep, outer=outer, dedup="id" if dedup else None)
    return lines if "id" in header else lines.drop("id")


def sales_lines(so: DataFrame, p: Params) -> DataFrame:
    """Flat period order lines with customer, place, channel, warehouse, prices and gross value."""
    header = ["order_id", "order_number", "order_date", "state", "channel_name", "warehouse_name",
              "customer_id", "customer_name", "shipment_address_city", "shipment_region_name",
              "shipment_country_name"]
    fields = {"id": "line_id", "line_type": "line_type", "product_id": "product_id",
              "product_code": "product_code", "quantity": "quantity", "list_price": "list_price",
              "unit_price": "unit_price"}
    df = order_lines(so, p, header, fields)
    return df.select(*header, *fields.values(), T.gross(F.col("quantity"), F.col("list_price")).alias("gross"))


def daily_product_sales(so: DataFrame, p: Params, by_place: bool = True) -> DataFrame:
    """Units and gross value per order date, code, state, line type and (optionally) invoice place."""
    place = ["invoice_region_name", "invoice_country_name", "invoice_address_city"] if by_place else []
    df = order_lines(so, p, ["order_date", "state", *place],
                     ["product_code", "line_type", "quantity", "list_price"])
    return (
        df.groupBy("order_date", "product_code", "state", F.col("line_type").alias("sale_type"), *place)
        .agg(F.sum("quantity").cast("decimal(28,4)").alias("quantity"),
             F.sum(T.gross(F.col("quantity"), F.col("list_price"))).cast("decimal(38,8)").alias("gross_sales"))
    )


def reorder_demand(so: DataFrame, p: Params) -> DataFrame:
    """Units ordered per date, order, channel, product, state and line type since the first of
    this month two years ago, with no upper bound, for stock reordering."""
    since = p.month_start.replace(year=p.month_start.year - 2)
    df = order_lines(so, p, ["order_date", "order_id", "channel_name", "state"],
                     ["product_id", "product_code", "line_type", "quantity"], since=since, until=False)
    return (
        df.groupBy("order_date", "order_id", "channel_name", "product_id", "product_code", "state",
                   F.col("line_type").alias("sale_type"))
        .agg(F.sum("quantity").cast("decimal(28,4)").alias("quantity_sold"))
    )


def order_product_index(so: DataFrame, p: Params) -> DataFrame:
    """Non-draft period orders with their products, once per distinct line quantity. The order's own
    ``id`` names it: shipments refer to it, and it is never NULL."""
    live = so.where(F.col("state") != "draft")
    df = order_lines(live, p, ["id", "order_number", "state", "order_date"],
                     ["product_id", "quantity"])
    return (
        df.select(F.col("id").alias("sales_order_id"), "order_number",
                  F.col("state").alias("sales_state"), F.col("order_date").alias("sales_order_date"),
                  "product_id", "quantity")
        .distinct()
        .drop("quantity")
    )


def order_dates(so: DataFrame, p: Params) -> DataFrame:
    """Order id and date of every stored order row in the period; repeated rows stay."""
    return so.where(T.in_period(F.col("order_date"), p)).select("order_id", "order_number", "order_date")


def order_age_columns(order_date, state, p: Params) -> list:
    """Open-order age in days and the 15/30/60/90-day labels and sort keys."""
    age = F.datediff(F.lit(p.as_of), order_date)
    open_ = state == "processing"
    cols = [F.when(open_, age).cast("int").alias("order_age_days")]
    labels, keys = [], []
    for width, cap in buckets.ORDER_AGE_SCHEMES:
        shown = state.isNull() | open_
        labels.append(F.when(shown, buckets.bucket_label(age, width, cap)).alias(f"days_{width}"))
        keys.append(buckets.bucket_key(age, width, cap).cast("int").alias(f"sort_{width}"))
    return cols + labels + keys


def open_order_aging(so: DataFrame, p: Params) -> DataFrame:
    """Age in days of each processing order in the period with 15/30/60/90-day buckets."""
    orders = (so.where(T.in_period(F.col("order_date"), p))
              .select("id", "state", "order_date").dropDuplicates(["id"]))
    return orders.select(F.col("id").alias("order_id"), "state", "order_date",
                         *order_age_columns(F.col("order_date"), F.col("state"), p))


def _group_keys():
    return [F.lower(F.col("product_code")).alias("prod_code"), "order_date", "shipment_country_name"]


def _sold(p: Params):
    return T.sold(F.col("line_type"), F.col("state"), F.col("product_code"), p)


def _measure_lines(so: DataFrame, p: Params, header: list[str], *more: str, **options) -> DataFrame:
    """Period order lines with the fields that most measures need, and ``more``. Whole orders are shuffled,
    so a field that a report doesn't use is best left out."""
    return order_lines(so, p, ["order_id", "order_date", "state", *header],
                       {f: ("line_id" if f == "id" else f) for f in (*MEASURED, *more)}, outer=False, **options)


def _lines_by_order(so: DataFrame, p: Params, dims: list[str]) -> DataFrame:
    """Period lines of each order once, with ``new_order``: true on the first sold line that an order id
    has under a lower-cased code, day and ``dims``.

    Counting these marks gives the distinct orders of such a group. What an order id has for a day and
    ``dims`` lies in one partition, so one shuffle serves both for the marks and for leaving out repeated
    orders. Orders without an order id are spread by their own id."""
    orders = so.where(T.in_period(F.col("order_date"), p)).withColumns({"order_key": F.coalesce("order_id", "id"), "lines": only("lines", *MEASURED)})
    orders = orders.repartition("order_key", "order_date", *dims)

    def counts(line: Column) -> Column:
        return F.coalesce(T.sold(line["line_type"], F.col("state"), line["product_code"], p) & F.col("order_id").isNotNull(), F.lit(False))

    def marked(line: Column, i: Column) -> Column:
        before = F.concat(F.flatten("earlier"), F.slice("lines", 1, i))  # lines of the same order id
        known = F.exists(before, lambda x: x["counts"] & (F.lower(x["product_code"]) == F.lower(line["product_code"])))
        return line.withField("new_order", line["counts"] & ~known)

    same = Window.partitionBy("order_key", "order_date", *dims).orderBy("id")
    orders = orders.withColumn("lines", F.transform("lines", lambda x: x.withField("counts", counts(x)))).withColumns({
        "copy": F.lag("id").over(same) == F.col("id"), "earlier": F.collect_list("lines").over(same.rowsBetween(Window.unboundedPreceding, -1))})
    orders = orders.where("copy IS NOT TRUE").withColumn("lines", F.transform("lines", marked))
    return _measure_lines(orders, p, dims, "new_order", dedup=False)


def margin_analysis(so: DataFrame, p: Params) -> DataFrame:
    """Margin per lower-cased code, day, country, channel, warehouse, customer and salesperson,
    with a margin decile label (exact at decile boundaries)."""
    dims = ["shipment_country_name", "channel_name", "warehouse_name", "customer_name", "sales_person_name"]
    df = _lines_by_order(so, p, dims)
    q, lp, up = F.col("quantity"), F.col("list_price"), F.col("unit_price")
    sold = _sold(p)
    no_ship = T.not_ship(F.col("product_code"), p)
    g = df.groupBy(F.lower(F.col("product_code")).alias("prod_code"), "order_date", *dims).agg(
        F.max(T.when0(sold, F.lit(1))).cast("long").alias("products"),
        F.count_if("new_order").alias("orders"),
        T.sum_if(sold, q).alias("quantity"),
        T.sum_if((lp > up) & no_ship, T.markdown(q, lp, up)).alias("discount"),
        T.sum_if(sold, T.gross(q, lp)).alias("product_sales"),
        T.sum_if(sold, F.col("cost_price_cpny_ccy_cache")).alias("cogs"),
        T.sum_if(T.live(F.col("state")), F.col("gross_profit_cpny_ccy_cache")).alias("gross_profit"),
    )
    gp, ps = F.col("gross_profit"), F.col("product_sales")
    idx = buckets.exact_floor_div(gp * 10, ps)
    bucket = (
        F.when(ps == 0, F.lit("No Sales"))
        .when(idx < 0, F.lit("Negative Margin"))
        .when(idx >= 10, F.lit("Above 100%"))
        .otherwise(buckets.decile_label(idx))
    )
    return g.select("prod_code", "order_date", *dims, "products", "orders", "quantity", "discount",
                    "product_sales", "cogs", "gross_profit", T.ratio(gp, ps).alias("margin"),
                    bucket.alias("margin_bucket"))


def discount_analysis(so: DataFrame, p: Params) -> DataFrame:
    """Discount, sales, cost, shipping and returns per lower-cased code, day, place, channel,
    warehouse, customer and salesperson. The mean discount rate counts lines that are not
    discounted sales as 0."""
    dims = ["shipment_country_name", "shipment_region_name", "shipment_address_city", "channel_name",
            "warehouse_name", "customer_name", "sales_person_name"]
    df = _lines_by_order(so, p, dims)
    q, lp, up = F.col("quantity"), F.col("list_price"), F.col("unit_price")
    sold = _sold(p)
    live = T.live(F.col("state"))
    code_ship = T.ship(F.col("product_code"), p)
    rate = F.when(sold & (lp > 0), (lp - up).cast("double") / lp.cast("double")).otherwise(F.lit(0.0))
    g = df.groupBy(F.lower(F.col("product_code")).alias("prod_code"), "order_date", *dims).agg(
        F.max(T.when0(sold, F.lit(1))).cast("long").alias("products"),
        F.count_if("new_order").alias("orders"),
        T.sum_if(sold, q).alias("quantity"),
        T.sum_if(sold, T.markdown(q, lp, up)).alias("discount"),
        F.avg(rate).alias("discount_percent"),
        T.sum_if(sold, T.gross(q, lp)).alias("product_sales"),
        T.sum_if(sold, F.col("cost_price_cpny_ccy_cache")).alias("cogs"),
        T.sum_if(live, F.col("gross_profit_cpny_ccy_cache")).alias("gross_profit"),
        T.sum_if((F.col("line_type") == "sale") & live & code_ship, T.gross(q, lp)).alias("shipping"),
        T.sum_if((F.col("line_type") == "return") & live, F.abs(T.gross(q, lp))).alias("returned"),
    )
    gp, ps = F.col("gross_profit"), F.col("product_sales")
    return g.select(
        "prod_code", "order_date", *dims, "products", "orders", "quantity", "discount", "discount_percent",
        "product_sales", "cogs", "gross_profit", "shipping", "returned",
        F.when(ps > 0, gp.cast("double") / ps.cast("double")).otherwise(F.lit(0.0)).alias("margin"),
        (ps - F.col("discount") - F.col("returned")).cast("decimal(28,4)").alias("net_sales"),
    )


def merch_sales_lines(so: DataFrame, p: Params) -> DataFrame:
    """Per live period sales line: gross, goods sales, units, COGS, markdown, discount rate and
    decile, profit and a zero-cost flag."""
    df = _measure_lines(so, p, [], "id")
    q, lp, up = F.col("quantity"), F.col("list_price"), F.col("unit_price")
    live = T.live(F.col("state"))
    sale = F.col("line_type") == "sale"
    goods_sale = live & sale & T.goods(F.col("product_code"), p)
    rate = F.when(goods_sale, F.when(lp != 0, F.round((lp - up) / lp, 4))).otherwise(F.lit(0))
    d = F.round(F.col("discount_rate") * 100).cast("int")
    decile = (
        F.when(d.isNull() | (d < 0) | (d > 100), F.lit(None).cast("string"))
        .when(d == 100, F.lit("90% - 100%"))
        .otherwise(buckets.decile_label(F.floor(d / 10).cast("int")))
    )
    out = df.select(
        "order_id", "line_id", "order_date", "product_code",
        T.when0(live & sale, T.gross(q, lp)).cast("decimal(28,4)").alias("gross_sales"),
        T.when0(goods_sale, T.gross(q, lp)).cast("decimal(28,4)").alias("product_sales"),
        T.when0(goods_sale, q).cast("decimal(18,4)").alias("units"),
        T.when0(goods_sale, F.col("cost_price_cpny_ccy_cache")).cast("decimal(18,4)").alias("cogs"),
        T.when0(goods_sale, T.markdown(q, lp, up)).cast("decimal(28,4)").alias("markdown"),
        rate.cast("decimal(18,4)").alias("discount_rate"),
        T.when0(live, F.col("gross_profit_cpny_ccy_cache")).cast("decimal(18,4)").alias("profit"),
        (F.col("cost_price_cpny_ccy_cache") == 0).alias("zero_cost"),
    )
    return out.withColumn("discount_decile", decile)


def first_shipped(shp: DataFrame) -> DataFrame:
    """Earliest ``shipped_at`` per sales order line over non-cancelled shipments."""
    moves = unnest(shp.where(F.col("state") != "cancel"), "moves", ["order_line_id"],
                   keep=["shipped_at"], outer=False)
    return moves.where(F.col("order_line_id").isNotNull()).groupBy("order_line_id").agg(
        F.min("shipped_at").alias("shipped_at"))


def sales_line_metrics(so: DataFrame, shp: DataFrame, p: Params) -> DataFrame:
    """Per period sales line: twelve measures, profit margin, whether it was shipped, and the open-order
    aging columns. An order without lines keeps one row with NULL measures."""
    header = ["order_id", "order_number", "order_date", "state", "channel_name", "customer_id", "customer_name",
              "sales_person_name", "shipment_address_city", "shipment_region_name", "shipment_country_name",
              "shipping_start_date", "shipping_end_date"]
    fields = {"id": "sale_line_id", "line_type": "sale_type", "product_id": "product_id", "product_code": "product_code",
              "quantity": "qty", "list_price": "list_price", "unit_price": "unit_price",
              "cost_price_cpny_ccy_cache": "cost", "gross_profit_cpny_ccy_cache": "profit"}
    df = order_lines(so, p, header, fields)
    q, lp, up = F.col("qty"), F.col("list_price"), F.col("unit_price")
    state, code = F.col("state"), F.col("product_code")
    live, goods = T.live(state), T.not_ship(code, p)
    sale, returned = F.col("sale_type") == "sale", F.col("sale_type") == "return"
    gross = T.gross(q, lp)
    has_line = F.coalesce(*[F.col(f).cast("string") for f in fields.values()]).isNotNull()

    def measure(name, cond, value):
        return F.when(has_line, T.when0(cond, value)).cast("decimal(28,4)").alias(name)

    measures = [
        measure("gross_sales", sale & live & goods, gross),
        measure("discounts", goods & (lp > up), T.markdown(q, lp, up)),
        measure("gross_profit", sale & live & goods, F.col("profit")),
        measure("cogs", sale & live & goods, F.col("cost")),
        measure("shipping", sale & live & T.ship(code, p), gross),
        measure("returned", returned & live, F.abs(gross)),
        measure("quantity_units", sale & live & goods, q),
        measure("returned_units", returned & live, F.abs(q)),
        measure("value_shipped", sale & (state == "done"), gross),
        measure("quantity_open_orders", sale & goods & (state == "processing"), q),
        measure("quantity_cancel_orders", sale & goods & (state == "cancel"), q),
        measure("gross_cancel_orders", sale & (state == "cancel"), gross),
    ]
    lines = df.select(*header, "sale_line_id", "sale_type", "product_id", "product_code", "list_price", "unit_price", *measures)
    shipped = first_shipped(shp).withColumnRenamed("order_line_id", "sale_line_id")
    legend = F.when(F.col("shipped_at").isNull(), "Sales (Open Orders)").otherwise("Sales (Shipped)")
    return lines.join(shipped, "sale_line_id", "left").select(
        *lines.columns, T.ratio(F.col("gross_profit"), F.col("gross_sales")).alias("profit_margin"), legend.alias("legend"),
        *order_age_columns(F.col("order_date"), F.col("state"), p))


def first_sold_dates(so: DataFrame, p: Params) -> DataFrame:
    """Each customer's first order date with a sold line, over all history."""
    lines = unnest(so, "lines", ["line_type", "product_code"], keep=["customer_id", "order_date", "state"],
                   outer=False)
    return (lines.where(T.sold(F.col("line_type"), F.col("state"), F.col("product_code"), p))
            .groupBy("customer_id").agg(F.min("order_date").alias("first_sold_date")))


def sales_driver(so: DataFrame, shp: DataFrame, p: Params) -> DataFrame:
    """Sales line measures with ``new_vs_returning``: 0 when the order date is the customer's
    first sold date over all history, else 1 (also when the customer never bought)."""
    metrics = sales_line_metrics(so, shp, p).drop(
        "order_age_days", *[f"days_{w}" for w, _ in buckets.ORDER_AGE_SCHEMES],
        *[f"sort_{w}" for w, _ in buckets.ORDER_AGE_SCHEMES])
    first = first_sold_dates(so, p)
    out = metrics.join(first, "customer_id", "left")
    flag = F.when(F.col("order_date") == F.col("first_sold_date"), F.lit(0)).otherwise(F.lit(1))
    return out.withColumn("new_vs_returning", flag.cast("int"))


def _order_product_measures(so: DataFrame, p: Params) -> DataFrame:
    df = _measure_lines(so, p, ["channel_name"])
    q, lp, up = F.col("quantity"), F.col("list_price"), F.col("unit_price")
    sold = _sold(p)
    live_ret = (F.col("line_type") == "return") & T.live(F.col("state"))
    no_ship = T.not_ship(F.col("product_code"), p)
    g = df.groupBy("order_id", "product_code", "channel_name").agg(
        T.sum_if(sold, q).alias("gross_units"),
        T.sum_if(sold, T.gross(q, lp)).alias("gross_sales"),
        T.sum_if(sold, F.col("cost_price_cpny_ccy_cache")).alias("cost"),
        T.sum_if(live_ret, F.abs(q)).alias("returned_units"),
        T.sum_if(live_ret, F.abs(T.gross(q, lp))).alias("returns"),
        T.sum_if((lp > up) & no_ship, T.markdown(q, lp, up)).alias("discount"),
    )
    return g


def product_order_sales(prod: DataFrame, so: DataFrame, p: Params) -> DataFrame:
    """Products created up to a week after as_of, each with its period sales per order and
    channel; a product without sales keeps one row with NULL sales columns."""
    cutoff = p.as_of + dt.timedelta(days=7)
    products = prod.where(T.utc_date(F.col("create_date")) <= F.lit(cutoff)).select(
        F.col("id").alias("product_id"), F.col("code").alias("product_code"))
    groups = stored(_order_product_measures(so, p))  # the join reads it twice
    joined = keep_all_left(products, groups, ["product_code"])
    d = "decimal(28,4)"
    return joined.select(
        "product_id", F.col("product_code").alias("code"), "order_id", "channel_name",
        "gross_units", "gross_sales", "cost", "returned_units", "returns", "discount",
        (F.col("gross_units") - F.col("returned_units")).cast(d).alias("net_units"),
        (F.col("gross_sales") - F.col("returns") - F.col("discount")).cast(d).alias("net_value"),
        (F.col("gross_sales") - F.col("cost")).cast(d).alias("gross_margin"),
        (F.col("gross_sales") - F.col("returns") - F.col("discount") - F.col("cost")).cast(d).alias("net_margin"),
    )


def launch_window_sales(prod: DataFrame, so: DataFrame, p: Params) -> DataFrame:
    """Live sales of each product from its launch (create date) to launch + window days,
    without shipping or service codes. Sales and discount come from sale lines with quantity >= 0
    (gross and discount need a non-zero list price); returns are the absolute summed untaxed
    amount of return lines with negative quantities. ``min_launch`` leaves out earlier launches. Launch dates are dense-ranked newest first."""
    products = (
        prod.where(T.utc_date(F.col("create_date")) >= F.lit(p.min_launch) if p.min_launch else F.lit(True))
        .where(~F.lower(F.col("code")).contains(p.ship_pattern) & ~F.lower(F.col("code")).contains("service"))
        .select(F.col("id").alias("product_id"), F.col("code").alias("product_code"),
                T.utc_date(F.col("create_date")).alias("launch_date"))
    )
    lines = _measure_lines(so, p, [], "untaxed_amount_cpny_ccy_cache").where(T.live(F.col("state")))
    q, lp, up = F.col("quantity"), F.col("list_price"), F.col("unit_price")
    sale = F.col("line_type") == "sale"
    returned = (F.col("line_type") == "return") & (q < 0)
    # lines are summed per code and day first, so a code that many products share is joined day by day
    exact = "decimal(38,8)"
    days = lines.groupBy("product_code", "order_date").agg(
        T.sum_if(sale & (q >= 0), q, exact).alias("gross_units"),
        T.sum_if(sale & (q >= 0) & (lp != 0), T.gross(q, lp), exact).alias("gross_sales"),
        T.sum_if(sale & (q >= 0), F.col("cost_price_cpny_ccy_cache"), exact).alias("cost"),
        T.sum_if(returned, F.abs(q), exact).alias("returned_units"),
        T.sum_if(returned, F.col("untaxed_amount_cpny_ccy_cache"), exact).alias("returns"),
        T.sum_if(sale & (q >= 0) & (lp != 0) & (lp > up), T.markdown(q, lp, up), exact).alias("discount"),
    )
    joined = products.join(days, "product_code", "inner").where(
        F.col("order_date").between(F.col("launch_date"), F.date_add(F.col("launch_date"), p.launch_window_days)))
    sums = {c: F.sum(c).cast("decimal(28,4)") for c in ("gross_units", "gross_sales", "cost", "returned_units", "returns", "discount")}
    g = joined.groupBy("product_id", "product_code", "launch_date").agg(*[v.alias(c) for c, v in sums.items()]).withColumn("returns", F.abs("returns"))
    sold_products = g.drop("product_code", "launch_date")
    # One aggregate row per product at most, so a plain left join cannot meet a hot key.
    all_products = products.join(sold_products, "product_id", "left")
    # Launch dates are calendar days, so the ranked set is bounded by the calendar.
    ranks = (products.select("launch_date").distinct()
             .withColumn("launch_rank", F.dense_rank().over(Window.orderBy(F.col("launch_date").desc()))))
    d = "decimal(28,4)"
    out = all_products.join(F.broadcast(ranks), "launch_date", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return out.select(
        "product_id", "product_code", "launch_date", F.col("launch_rank").cast("int"),
        *[z(c).cast(d).alias(c) for c in ("gross_units", "gross_sales", "cost", "returned_units", "returns",
                                          "discount")],
        (z("gross_units") - z("returned_units")).cast(d).alias("net_units"),
        (z("gross_sales") - z("returns") - z("discount")).cast(d).alias("net_value"),
        (z("gross_sales") - z("cost")).cast(d).alias("gross_margin"),
        (z("gross_sales") - z("returns") - z("discount") - z("cost")).cast(d).alias("net_margin"),
    )


def sales_summary(so: DataFrame, p: Params) -> DataFrame:
    """Monthly sales with subtotals for every mix of channel, category and country, beside the same
    month of the year before (for as_of's own month only up to the same day).

    An order has one month, channel and country, so orders are counted by marking its first line and
    its first line of each category. Only sums are repeated for the eight groupings, never lines.
    Customers are counted from the list of what each one bought in a month."""
    split = ["channel_name", "product_category", "country"]
    subsets = [[c for k, c in enumerate(split) if n >> k & 1] for n in range(8)]
    first = p.period_start.replace(day=1)
    lines = _marked_lines(so, p, minus_years(first, 1))

    later = F.add_months("month", 12)
    compared = (later < F.lit(p.month_start)) | ((later == F.lit(p.month_start)) & F.col("to_date"))
    sums = lines.groupBy("month", "to_date", *split).agg(
        F.count(F.when(F.col("first_line"), F.col("id"))).alias("whole"), F.count(F.when(F.col("first_of_category"), F.col("id"))).alias("parts"),
        F.sum("quantity").alias("units"), F.sum(T.gross(F.col("quantity"), F.col("list_price"))).alias("gross"))
    own = F.when(F.col("month") >= F.lit(first), F.struct("month", "whole", "parts", "units", "gross", F.lit(None).cast("decimal(38,8)").alias("last_year")))
    none = [F.lit(None).cast(t).alias(c) for c, t in (("whole", "long"), ("parts", "long"), ("units", "decimal(28,4)"), ("gross", "decimal(38,8)"))]
    before = F.when(compared, F.struct(later.alias("month"), *none, F.col("gross").alias("last_year")))
    both = sums.select(*split, F.inline(F.array_compact(F.array(own, before))))
    sums = both.groupingSets([["month", *s] for s in subsets], "month", *split).agg(
        F.when(F.grouping("product_category") == 1, F.sum("whole")).otherwise(F.sum("parts")).alias("orders"),
        *[F.sum(c).alias(c) for c in ("units", "gross", "last_year")])

    def groups(subset: list[str]) -> Column:
        kept = F.transform("bought", lambda x: F.struct(*[(x[c] if c in subset else F.lit(None).cast("string")).alias(c) for c in split]))
        return F.array_distinct(kept)

    bought = lines.where(F.col("first_of_category") & F.col("customer_id").isNotNull() & (F.col("month") >= F.lit(first)))
    bought = bought.groupBy("month", "customer_id").agg(F.collect_set(F.struct(*split)).alias("bought"))
    customers = bought.select("month", F.inline(F.flatten(F.array(*map(groups, subsets))))).groupBy("month", *split).agg(F.count(F.lit(1)).alias("customers"))

    def total(column: str, name: str, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(name)

    return sums.unionByName(customers, allowMissingColumns=True).groupBy("month", *split).agg(
        total("orders", "orders", "long"), total("customers", "customers", "long"), total("units", "units", "decimal(28,4)"),
        total("gross", "gross_sales", "decimal(38,8)"), total("last_year", "last_year_sales", "decimal(38,8)")).where("orders > 0")


def _marked_lines(so: DataFrame, p: Params, since: dt.date) -> DataFrame:
    """Sold lines since a date, one copy per order id, with marks on each order's first line and its
    first line of each category. NULL channel, category and country read '(Blank)'."""
    blank = F.lit("(Blank)")
    fields = only("lines", "line_type", "product_code", "product_category", "quantity", "list_price")
    sold = F.filter("lines", lambda x: T.sold(x["line_type"], F.col("state"), x["product_code"], p))
    goods = F.transform(sold, lambda x: F.struct(F.coalesce(x["product_category"], blank).alias("product_category"), x["quantity"].alias("quantity"), x["list_price"].alias("list_price")))
    orders = so.where(F.col("order_date").between(F.lit(since), F.lit(p.period_end)))
    orders = orders.select("id", "customer_id", "order_date", "state", "channel_name", "shipment_country_name", fields).select(
        "id", "customer_id", F.trunc("order_date", "month").alias("month"), (F.dayofmonth("order_date") <= p.as_of.day).alias("to_date"),
        F.coalesce("channel_name", blank).alias("channel_name"), F.coalesce("shipment_country_name", blank).alias("country"),
        F.array_sort(goods).alias("goods"))
    # copies are few, so looking for them before the shuffle would only sort each part of the scan in memory
    orders = orders.repartition("id").dropDuplicates(["id"])

    def marked(x: Column, i: Column) -> Column:
        new = F.coalesce(F.get("goods", i - 1)["product_category"] != x["product_category"], F.lit(True))
        return F.struct((i == 0).alias("first_line"), new.alias("first_of_category"), *[x[c].alias(c) for c in ("product_category", "quantity", "list_price")])

    return orders.select("id", "customer_id", "month", "to_date", "channel_name", "country", F.inline(F.transform("goods", marked)))
