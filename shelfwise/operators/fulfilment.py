"""Fulfilment reports over outgoing ``shipments``: shipment lines, channels,
warehouse labour and the waiting-allocation work lists.

Shipments are unique per id, so no copy removal is needed; filters on the
shipment header are applied before the moves are flattened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import terms as T
from shelfwise.functions.nested import only, unnest
from shelfwise.functions.running import running_sums
from shelfwise.params import Params

ROLES = {"picker": "picked_at", "packer": "packed_at", "shipper": "shipped_at"}


def customer_shipment_lines(shp: DataFrame, p: Params) -> DataFrame:
    """Outgoing moves of customer shipments created in the period, any shipment state."""
    header = ["id", "number", "state", "create_date", "shipped_at", "delivered_at",
              "customer_id", "customer_name", "warehouse"]
    fields = {"move_type": "move_type", "state": "move_state", "order_id": "order_id",
              "order_number": "order_number", "order_line_id": "order_line_id",
              "product_code": "product_code", "quantity": "quantity", "unit_price": "unit_price"}
    recent = shp.where(T.utc_date_between(F.col("create_date"), p.period_start, p.period_end))
    moves = unnest(recent, "moves", fields, keep=header, outer=False)
    return moves.where(F.col("move_type") == "outgoing").select(
        F.col("id").alias("shipment_id"), *header[1:],
        "move_state", "order_id", "order_number", "order_line_id", "product_code", "quantity", "unit_price")


def order_channels(shp: DataFrame) -> DataFrame:
    """Distinct channel id and name pairs seen on shipment moves (NULL names kept)."""
    moves = unnest(shp, "moves", ["order_channel_id", "order_channel_name"], outer=False)
    return moves.where(F.col("order_channel_id").isNotNull()).distinct()


def _customer_handoff() -> Column:
    """The shipment has an outgoing move from an output zone to the customer."""
    return F.exists(only("moves", "move_type", "from_location_name", "to_location_name"), lambda m: (m["move_type"] == "outgoing")
                    & m["from_location_name"].contains("Output")
                    & (m["to_location_name"] == "Customer"))


def sold_order_ids(so: DataFrame) -> DataFrame:
    """Ids of sales orders with at least one line of type 'sale'."""
    return so.where(F.exists("lines.line_type", lambda kind: kind == "sale")).select("id")


def worker_hourly_activity(shp: DataFrame, so: DataFrame, p: Params, role: str = "picker") -> DataFrame:
    """Distinct retail order moves handled by each worker of ``role`` over the last six months,
    tagged with the UTC hour of the role's event and that hour on the as-of day."""
    event = ROLES[role]
    cond = ((F.col("state") != "cancel") & (F.col("picking_status") == "done")
            & T.human(F.col(role), p)
            & T.utc_date_between(F.col(event), p.months_back(6), p.as_of))
    if role != "picker":
        cond = cond & _customer_handoff()
    moves = unnest(shp.where(cond), "moves", ["order_id", "order_channel_name"],
                   keep=["id", role, event], outer=False)
    moves = moves.where(T.retail(F.col("order_channel_name"), p))
    sold = moves.join(sold_order_ids(so).withColumnRenamed("id", "order_id"), "order_id", "left_semi")
    hour = T.utc_hour(F.col(event))
    return sold.select(
        F.col(role).alias("worker"), F.col("id").alias("shipment_id"), "order_id",
        hour.alias("event_hour"),
        F.make_timestamp_ntz(F.lit(p.as_of.year), F.lit(p.as_of.month), F.lit(p.as_of.day),
                             hour, F.lit(0), F.lit(0)).alias("slot"),
    ).distinct()


def delivery_address(shp_cols=("shipment_address_line1", "shipment_address_city",
                               "shipment_region_name", "shipment_country_name")) -> Column:
    """Street, city, region and country joined by ', '; NULL when any part is NULL."""
    parts = []
    for i, c in enumerate(shp_cols):
        if i:
            parts.append(F.lit(", "))
        parts.append(F.col(c))
    return F.concat(*parts)


SHIPMENT_FIELDS = ["id", "number", "priority", "customer_name", "reference", "shipping_batch_number",
                   "warehouse", "warehouse_id", "planned_date", "assigned_time", "shipment_address_line1",
                   "shipment_address_city", "shipment_region_name", "shipment_country_name"]


def _picking_units(shp: DataFrame, p: Params, shipment_states: tuple[str, ...], move_state: str) -> DataFrame:
    """Units per shipment and product code on picking moves in ``move_state`` of shipments in
    ``shipment_states`` planned in the period."""
    head = shp.where(F.col("state").isin(*shipment_states)
                     & T.in_period(F.col("planned_date"), p))
    moves = unnest(head, "moves", ["move_type", "state", "product_code", "product_template_name",
                                   "product_category", "order_id", "order_number", "quantity"],
                   keep=SHIPMENT_FIELDS, outer=False)
    moves = moves.where((F.col("move_type") == "picking") & (F.col("state") == move_state))
    return moves.groupBy(*SHIPMENT_FIELDS, "product_code").agg(
        F.max("product_template_name").alias("product_template_name"),
        F.max("product_category").alias("product_category"),
        F.min("order_id").alias("order_id"),
        F.min("order_number").alias("order_number"),
        F.sum("quantity").cast("decimal(28,4)").alias("quantity"),
    )


def one_product_per_code(prod: DataFrame, active_only: bool = False) -> DataFrame:
    """Descriptive fields of one product per code (the lowest id, active ones only if asked)."""
    src = prod.where(F.col("active")) if active_only else prod
    pick = F.min_by(F.struct("id", "variant_name", "template_name", "category_name"), F.col("id"))
    return src.where(F.col("code").isNotNull()).groupBy(F.col("code").alias("product_code")) \
        .agg(pick.alias("p")).select("product_code", F.col("p.id").alias("product_id"),
                                     F.col("p.variant_name").alias("variant_name"),
                                     F.col("p.template_name").alias("template_name"),
                                     F.col("p.category_name").alias("category_name"))


def items_assigned(shp: DataFrame, prod: DataFrame, p: Params) -> DataFrame:
    """Units per shipment and active product on assigned picking moves of assigned or waiting
    shipments planned in the period, with the delivery address and priority label.

    A move matches every active product carrying exactly its code. The moves
    are summed per shipment and code before the join, so a code shared by many
    products multiplies shipment totals, not move rows.
    """
    head = shp.where(F.col("state").isin("assigned", "waiting") & T.in_period(F.col("planned_date"), p))
    header = ["id", "number", "state", "priority", "shipment_address_line1", "shipment_address_city",
              "shipment_region_name", "shipment_country_name"]
    moves = unnest(head, "moves", {"move_type": "move_type", "state": "move_state", "product_code": "product_code",
                                   "quantity": "quantity"}, keep=header, outer=False)
    moves = moves.where((F.col("move_type") == "picking") & (F.col("move_state") == "assigned"))
    units = moves.groupBy(*header, "product_code").agg(F.sum("quantity").cast("decimal(28,4)").alias("units"))
    active = prod.where(F.col("active") & F.col("code").isNotNull()).select(
        F.col("id").alias("product_id"), F.col("code").alias("product_code"))
    rows = units.join(active, "product_code")
    label = F.when(F.col("priority").isin(*T.PRIORITY_LABELS), T.priority_label(F.col("priority")))
    return rows.select(F.col("id").alias("shipment_id"), "number", "state", "product_id", "product_code", "units",
                       delivery_address().alias("address"), label.alias("priority_label"))


def _outgoing_per_order(shp: DataFrame, header: list, outer: bool) -> DataFrame:
    """Outgoing move units (and the plain sum of unit prices) per shipment, order and channel.

    The moves are filtered to outgoing ones on the shipment row; with ``outer``
    a shipment without any keeps one row with NULL order, channel and sums.
    """
    staged = shp.select(*header, F.filter(only("moves", "move_type", "order_id", "order_channel_name", "quantity", "unit_price"),
                                             lambda m: m["move_type"] == "outgoing").alias("moves"))
    moves = unnest(staged, "moves", {"order_id": "order_id", "order_channel_name": "channel_name",
                                     "quantity": "quantity", "unit_price": "unit_price"}, keep=header, outer=outer)
    return moves.groupBy(*header, "order_id", "channel_name").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("units"),
        F.sum("unit_price").cast("decimal(28,4)").alias("unit_price_sum"))


def _live_created(shp: DataFrame, p: Params) -> DataFrame:
    return shp.where((F.col("state") != "cancel") & T.utc_date_between(F.col("create_date"), p.period_start, p.as_of))


HOUR_BINS = ((12, "0-12 Hours"), (24, "13-24 Hours"), (36, "25-36 Hours"), (48, "37-48 Hours"), (60, "49-60 Hours"))


def delivery_performance(shp: DataFrame, p: Params) -> DataFrame:
    """Per non-cancelled period shipment, order and channel: outgoing units, ship-to-delivery time
    in whole seconds, minutes and hours, the hour bin, days since shipping and the weight. A
    shipment without outgoing moves keeps one row with NULL order, channel and units."""
    header = ["id", "number", "shipped_at", "delivered_at", "override_weight_lbs", "product_weight_lbs",
              "box_weight_lbs"]
    rows = _outgoing_per_order(_live_created(shp, p), header, outer=True)
    shipped, delivered = F.col("shipped_at"), F.col("delivered_at")
    micros = F.abs(F.unix_micros(delivered) - F.unix_micros(shipped))
    hours = F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
    bin_ = F.lit("Above 60 Hours")
    for top, label in reversed(HOUR_BINS):
        bin_ = F.when(hours <= top, F.lit(label)).otherwise(bin_)
    hour_bin = F.when(delivered.isNull(), F.lit(None)).when(shipped.isNull(), F.lit("Above 60 Hours")).otherwise(bin_)
    weight = F.coalesce(F.col("override_weight_lbs"), F.col("product_weight_lbs") + F.col("box_weight_lbs"))
    return rows.select(
        F.col("id").alias("shipment_id"), "number", "order_id", "channel_name", "units",
        F.coalesce(F.floor(micros / F.lit(1_000_000)), F.lit(0)).cast("bigint").alias("delivery_seconds"),
        F.coalesce(F.floor(micros / F.lit(60_000_000)), F.lit(0)).cast("bigint").alias("delivery_minutes"),
        hours.alias("delivery_hours"), hour_bin.cast("string").alias("hour_bin"),
        F.datediff(F.lit(p.as_of), T.utc_date(shipped)).cast("int").alias("days_since_shipped"),
        weight.cast("double").alias("weight"))


def shipment_throughput(shp: DataFrame, p: Params) -> DataFrame:
    """Per non-cancelled period shipment, order and channel of its outgoing moves: units, the plain
    sum of unit prices, the workers, the UTC milestone dates and the refresh instant."""
    header = ["id", "number", "state", "picker", "packer", "shipper", "create_date", "picked_at", "packed_at",
              "shipped_at"]
    rows = _outgoing_per_order(_live_created(shp, p), header, outer=False)
    return rows.select(
        F.col("id").alias("shipment_id"), "number", "state", "order_id", "channel_name", "units", "unit_price_sum",
        "picker", "packer", "shipper", T.utc_date(F.col("create_date")).alias("created_on"),
        T.utc_date(F.col("picked_at")).alias("picked_on"), T.utc_date(F.col("packed_at")).alias("packed_on"),
        T.utc_date(F.col("shipped_at")).alias("shipped_on"), F.lit(p.instant).cast("timestamp").alias("refreshed_at"))


def worker_targets(shp: DataFrame, so: DataFrame | None, p: Params, role: str = "picker") -> DataFrame:
    """Per named worker of ``role`` over the last three months of retail, order-linked moves:
    hours worked (per local day, last minus first event, summed and rounded to 2 places), days
    worked and units. Pickers and packers are listed, and their units counted, for moves of known sales
    orders; shippers for all, with the number of shipments.

    Pickers are timed in the picker zone on done pickings, the others in the
    worker zone; pickers and packers skip cancelled shipments, shippers need
    done ones. Every move type counts, so picking and outgoing moves both add
    units. Days are grouped per worker and day before the per-worker sum, so a
    busy worker is two small partial aggregations, not one large group.
    """
    event = ROLES[role]
    zone = p.picker_zone if role == "picker" else p.worker_zone
    if role == "shipper":
        cond = F.col("state") == "done"
    else:
        cond = F.col("state") != "cancel"
    if role == "picker":
        cond = cond & (F.col("picking_status") == "done")
    since = p.months_back(3)
    # local days lie within a day of the same UTC days; this wider range reaches the scan
    cond = cond & T.utc_date_between(F.col(event), since - dt.timedelta(days=1), p.as_of + dt.timedelta(days=1))
    local = T.local_clock(F.col(event), zone)
    moves = unnest(shp.where(cond & T.human(F.col(role), p)), "moves", ["order_id", "order_channel_name", "quantity"],
                   keep=["id", F.col(role).alias("worker"), local.alias("local_at")], outer=False)
    moves = moves.where(T.utc_date(F.col("local_at")).between(F.lit(since), F.lit(p.as_of))
                        & F.col("order_id").isNotNull() & T.retail(F.col("order_channel_name"), p))
    if role == "shipper":
        moves = moves.withColumn("known", F.lit(True))
    else:
        orders = so.select(F.col("id").alias("order_id"), F.lit(True).alias("known")).distinct()
        moves = moves.join(orders, "order_id", "left")
    days = moves.groupBy("worker", T.utc_date(F.col("local_at")).alias("day")).agg(
        T.hours_between(F.max("local_at"), F.min("local_at")).alias("hours"),
        F.sum(F.when(F.col("known"), F.col("quantity"))).alias("units"),
        F.count("known").alias("known"), F.count_distinct("id").alias("shipments"))
    # a shipment is shipped at one instant, so no two days share one
    return days.groupBy(F.col("worker").alias(role)).agg(
        F.round(F.sum("hours"), 2).alias("total_hours_worked"),
        F.count(F.lit(1)).alias("days_worked"),
        F.sum("units").cast("decimal(28,4)").alias("total_quantity"),
        *([F.sum("shipments").alias("total_shipment_count")] if role == "shipper" else []),
        F.sum("known").alias("known")).where("known > 0").drop("known")


def packer_targets(shp: DataFrame, so: DataFrame, p: Params) -> DataFrame:
    """Hours, days and units of each packer over the last three months."""
    return worker_targets(shp, so, p, "packer")


def shipper_targets(shp: DataFrame, p: Params) -> DataFrame:
    """Hours, days, units and shipments of each shipper over the last three months."""
    return worker_targets(shp, None, p, "shipper")


def stock_allocation(shp: DataFrame, cur: DataFrame, p: Params) -> DataFrame:
    """Share a code's available stock out among the shipments that wait for it: urgent ones first, then
    by planned date and id. A shipment gets what those before it left."""
    heads = shp.where((F.col("state") == "waiting") & T.in_period(F.col("planned_date"), p))
    moves = unnest(heads, "moves", ["move_type", "state", "product_code", "quantity"],
                   keep=[F.col("id").alias("shipment_id"), "priority", "planned_date"], outer=False)
    moves = moves.where((F.col("move_type") == "picking") & (F.col("state") == "draft") & F.col("product_code").isNotNull() & (F.col("quantity") > 0))
    turn = F.when(F.col("priority").isin("0", "1", "2"), 2 - F.col("priority").cast("int")).otherwise(3)
    wanted = moves.groupBy("shipment_id", turn.alias("turn"), "planned_date", "product_code").agg(F.sum("quantity").cast("decimal(28,4)").alias("units"))
    # a code that many shipments wait for is summed in chunks of one urgency and day
    summed = running_sums(wanted, ["product_code"], [F.col(c) for c in ("turn", "planned_date", "shipment_id")],
                          {"__turn": F.col("turn"), "__day": F.col("planned_date")}, {"so_far": F.col("units")})
    stock = cur.groupBy("product_code").agg(F.sum("quantity_available").alias("stock"))
    held = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)) - (F.col("so_far") - F.col("units"))
    rows = summed.join(stock, "product_code", "left").withColumn("allocated", F.least("units", F.greatest(held, F.lit(0))).cast("decimal(28,4)"))
    rows = rows.select("shipment_id", "product_code", "units", "allocated", (F.col("units") - F.col("allocated")).cast("decimal(28,4)").alias("short"))
    return rows.withColumn("ships_complete", F.max("short").over(Window.partitionBy("shipment_id")) == 0)


def product_sales_summary(so: DataFrame) -> DataFrame:
    """Per product code over all orders: the latest order date with a line of it and units ordered.

    Orders delivered more than once count once. The aggregation is partial
    per task before the shuffle, so a hot code costs one row per task.
    """
    lines = unnest(so.select("id", "order_date", "lines"), "lines", ["product_code", "quantity"],
                   keep=["id", "order_date"], outer=False, dedup="id")
    return lines.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.max("order_date").alias("latest_sale_date"),
        F.sum("quantity").cast("decimal(28,4)").alias("units_ordered"))


def available_by_code(prod: DataFrame, cur: DataFrame) -> DataFrame:
    """Available units per product code, summed over warehouses and over all products that share it."""
    by_id = cur.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity_available").alias("units"))
    return prod.where(F.col("code").isNotNull()).join(by_id, "id").groupBy(F.col("code").alias("product_code")).agg(
        F.sum("units").cast("decimal(28,4)").alias("quantity_available"))


def items_waiting(shp: DataFrame, so: DataFrame, prod: DataFrame, cur: DataFrame, p: Params,
                  forecast: DataFrame | None = None) -> DataFrame:
    """Units on draft picking moves of waiting shipments planned in the period, per shipment and
    product code, with the available stock of all its products, forecast units, latest sale date, the
    delivery address and the priority label.

    ``forecast`` holds ``product_code, forecast_quantity`` when a demand forecast exists; without
    one the forecast is 0.
    """
    units = _picking_units(shp, p, ("waiting",), "draft")
    products = one_product_per_code(prod)
    rows = (units.join(products, "product_code", "left")
            .join(product_sales_summary(so), "product_code", "left")
            .join(available_by_code(prod, cur), "product_code", "left"))
    if forecast is not None:
        rows = rows.join(forecast.groupBy("product_code").agg(
            F.sum("forecast_quantity").alias("forecast_quantity")), "product_code", "left")
    else:
        rows = rows.withColumn("forecast_quantity", F.lit(None).cast("decimal(28,4)"))
    return rows.select(
        "product_code", "variant_name", F.col("template_name").alias("template"),
        "product_template_name", "planned_date", T.priority_label(F.col("priority")).alias("priority"),
        "reference", "shipping_batch_number", "customer_name", delivery_address().alias("delivery_address"),
        F.col("id").alias("shipment_id"), F.col("number").alias("shipment_number"), "order_id", "order_number",
        "warehouse", "warehouse_id", "quantity", "product_category",
        F.coalesce("forecast_quantity", F.lit(0)).cast("decimal(28,4)").alias("forecast_quantity"),
        F.coalesce("quantity_available", F.lit(0)).cast("decimal(28,4)").alias("quantity_available"),
        "shipment_region_name", "shipment_address_city", "shipment_country_name", "latest_sale_date",
    )
