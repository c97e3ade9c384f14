"""Data-quality extracts: flat copies of the period's documents, every row numbered within
its document (``idx``) and marked so that summing ``marker`` counts the documents that
carry a key (0 when the key is missing, 1 on the first row, NULL on the others).

Where a document's rows come from its own arrays, ``idx`` is computed from the
element positions on the document row itself, so the extract needs no window
and no shuffle. Only the sales and purchase extracts, whose rows pair a
document with other documents, number them with a window partitioned by the
document key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import terms as T
from shelfwise.functions.documents import first_row_marker
from shelfwise.functions.nested import fan_out, only, sorted_array, unnest
from shelfwise.operators.inventory import inventory_overview
from shelfwise.operators.purchasing import po_line_supplier
from shelfwise.operators.sales import order_lines
from shelfwise.params import Params


def _created_in_period(p: Params) -> Column:
    return T.utc_date_between(F.col("create_date"), p.period_start, p.period_end)


def dq_customer_shipments(shp: DataFrame, p: Params) -> DataFrame:
    """Period customer shipments x moves x packages (an empty array gives one NULL element).
    Rows are numbered by move position, then package position."""
    heads = shp.where(_created_in_period(p)).select(
        F.col("id").alias("shipment_id"), "number", "state", "carrier", "tracking_number",
        F.arrays_zip(F.col("moves.product_code").alias("product_code"),
                     F.col("moves.quantity").alias("quantity")).alias("m"),
        F.col("packages.box_weight_lbs").alias("w"), fan_out(F.col("packages")).alias("npk"))
    moves = heads.select("*", F.posexplode_outer("m").alias("mp", "mv")).drop("m")
    rows = moves.select("*", F.posexplode_outer("w").alias("pp", "box_weight_lbs")).drop("w")
    move_pos = (F.col("mp") + 1).cast("int")
    pkg_pos = (F.col("pp") + 1).cast("int")
    idx = ((F.coalesce(move_pos, F.lit(1)) - 1) * F.col("npk") + F.coalesce(pkg_pos, F.lit(1))).cast("int")
    return rows.select(
        "shipment_id", "number", "state", "carrier", "tracking_number", move_pos.alias("move_position"),
        pkg_pos.alias("package_position"), F.col("mv.product_code").alias("product_code"),
        F.col("mv.quantity").alias("quantity"), "box_weight_lbs", idx.alias("idx"),
        first_row_marker(F.col("shipment_id").isNull(), idx).alias("marker"))


def dq_sales_orders(so: DataFrame, shp: DataFrame, p: Params) -> DataFrame:
    """Period order lines x the shipments carrying the order, with the units and the plain sum
    of unit prices of the order's moves on each shipment.

    The shipment sums are per order and shipment, so they repeat on every line
    of the order (a line-level reader must not add them up across lines).
    Rows are numbered per order id by line id, then shipment id.
    """
    lines = order_lines(so, p, ["id", "order_number", "order_date", "state", "channel_name", "customer_name"],
                        {"id": "line_id", "product_code": "product_code", "quantity": "quantity",
                         "unit_price": "unit_price"})
    moves = unnest(shp, "moves", ["order_id", "quantity", "unit_price"],
                   keep=[F.col("id").alias("shipment_id"), F.col("number").alias("shipment_number"),
                         F.col("state").alias("shipment_state")], outer=False)
    per_shipment = moves.where(F.col("order_id").isNotNull()).groupBy(
        "order_id", "shipment_id", "shipment_number", "shipment_state").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("shipped_units"),
        F.sum("unit_price").cast("decimal(28,4)").alias("shipped_unit_price_sum"))
    joined = lines.join(per_shipment, lines["id"] == per_shipment["order_id"], "left").drop("order_id")
    w = Window.partitionBy("id").orderBy(F.col("line_id").asc_nulls_last(), F.col("shipment_id").asc_nulls_last())
    idx = F.row_number().over(w).cast("int")
    out = joined.select(F.col("id").alias("order_id"), "order_number", "order_date", "state", "channel_name",
                        "customer_name", "line_id", "product_code", "quantity", "unit_price", "shipment_id",
                        "shipment_number", "shipment_state", "shipped_units", "shipped_unit_price_sum",
                        idx.alias("idx"))
    return out.withColumn("marker", first_row_marker(F.col("order_id").isNull(), F.col("idx")))


def dq_purchase_orders(po: DataFrame, ss: DataFrame, mo: DataFrame, p: Params) -> DataFrame:
    """Period purchase-order units per order, product and effective date.

    The effective date comes from the receiving move (else its shipment) of
    each purchase line, or, for a line nobody received, from the manufacturing
    order whose number is the purchase order's reference. Ordered units are
    summed over line x receipt rows, so a line received in two moves counts
    twice, as the fan-out implies; received units are the moves' own units.
    Rows are numbered per purchase order by date, then product code.
    """
    heads = po.where(T.in_period(F.col("purchase_date"), p))
    lines = unnest(heads, "lines", {"id": "line_id", "product_code": "product_code", "quantity": "ordered"},
                   keep=[F.col("id").alias("po_id"), F.col("number").alias("po_number"), "supplier_name",
                         F.col("state").alias("po_state"), "reference"], outer=False)
    moves = unnest(ss, "moves", {"order_line_id": "line_id", "quantity": "received",
                                 "effective_date": "move_date"},
                   keep=[F.col("effective_date").alias("shipment_date")], outer=False)
    moves = moves.where(F.col("line_id").isNotNull()).select(
        "line_id", "received", F.coalesce("move_date", "shipment_date").alias("receipt_date"))
    made = mo.where(F.col("number").isNotNull()).groupBy(F.col("number").alias("reference")).agg(
        F.min("effective_date").alias("mo_date"))
    rows = lines.join(moves, "line_id", "left").join(made, "reference", "left")
    eff = F.coalesce(F.col("receipt_date"), F.col("mo_date"))
    g = rows.groupBy("po_id", "po_number", "supplier_name", "po_state", "product_code",
                     eff.alias("effective_date")).agg(
        F.sum("ordered").cast("decimal(28,4)").alias("ordered_units"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("decimal(28,4)").alias("received_units"))
    w = Window.partitionBy("po_id").orderBy(F.col("effective_date").asc_nulls_last(),
                                            F.col("product_code").asc_nulls_last())
    out = g.withColumn("idx", F.row_number().over(w).cast("int"))
    return out.withColumn("marker", first_row_marker(F.col("po_id").isNull(), F.col("idx")))


def dq_supplier_invoices(inv: DataFrame, po: DataFrame, p: Params) -> DataFrame:
    """Period vendor invoice lines with the supplier of the purchase order owning each line,
    numbered per invoice by line id (NULL last). The key is the invoice number; only NULL
    counts as missing."""
    heads = inv.where((F.col("invoice_type") == "in") & T.in_period(F.col("invoice_date"), p)).select(
        F.col("id").alias("invoice_id"), "invoice_number", "invoice_date", "state", "contact_name",
        sorted_array(only("lines", "id", "product_code", "amount", "purchase_line_id"), "id").alias("lines"))
    lines = unnest(heads, "lines", {"id": "line_id", "product_code": "product_code", "amount": "amount",
                                    "purchase_line_id": "purchase_line_id"},
                   keep=["invoice_id", "invoice_number", "invoice_date", "state", "contact_name"],
                   outer=True, position="pos")
    joined = lines.join(po_line_supplier(po), "purchase_line_id", "left")
    idx = F.coalesce(F.col("pos"), F.lit(1)).cast("int")
    return joined.select("invoice_id", "invoice_number", "invoice_date", "state", "contact_name", "line_id",
                         "product_code", "amount", "supplier_name", idx.alias("idx"),
                         first_row_marker(F.col("invoice_number").isNull(), idx).alias("marker"))


def dq_supplier_shipments(ss: DataFrame, p: Params) -> DataFrame:
    """Period inbound shipment moves with carrier, tracking and weight, numbered per shipment
    by move position. A shipment id of 0 counts as missing; NULL does not."""
    rows = unnest(ss.where(_created_in_period(p)), "moves", ["product_code", "quantity", "weight"],
                  keep=[F.col("id").alias("shipment_id"), "number", "state", "carrier", "carrier_service",
                        "tracking_number"], outer=True, position="move_position")
    idx = F.coalesce(F.col("move_position"), F.lit(1)).cast("int")
    return rows.select("shipment_id", "number", "state", "carrier", "carrier_service", "tracking_number",
                       "move_position", "product_code", "quantity", "weight", idx.alias("idx"),
                       first_row_marker(F.col("shipment_id").eqNullSafe(0), idx).alias("marker"))


def dq_products(prod: DataFrame) -> DataFrame:
    """Products x costs rounded to cents (halves away from zero) with their flags, numbered per
    product by cost (NULL last)."""
    staged = prod.select("id", "code", "variant_name", "category_root_name", "active", "sellable", "purchasable",
                         F.array_sort(F.col("costs.cost")).alias("c"))
    rows = staged.select("*", F.posexplode_outer("c").alias("pos", "raw")).drop("c")
    idx = F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int")
    return rows.select("id", "code", "variant_name", "category_root_name", "active", "sellable", "purchasable",
                       F.round("raw", 2).cast("decimal(18,2)").alias("cost"), idx.alias("idx"),
                       first_row_marker(F.col("id").isNull(), idx).alias("marker"))


def dq_inventory(cur: DataFrame, mov: DataFrame, so: DataFrame, p: Params) -> DataFrame:
    """Stock overview per product id, code and warehouse name without the reservation, 30-day
    and demand columns: snapshot stock, units assigned to storage, done sale units over the
    last year and net sales."""
    g = inventory_overview(cur, mov, so, p, with_demand=False)
    return g.select("product_id", "product_code", "warehouse_name", "on_hand", "available", "inbound",
                    "outbound", "assigned_to_storage", "units_1y", "net_sales")


def dq_customer_invoices(inv: DataFrame, so: DataFrame, p: Params) -> DataFrame:
    """Period customer invoice lines with the customer and channel of the sales order each line
    names, numbered per invoice by line id (NULL last). The key is the invoice number; NULL and
    the empty string count as missing."""
    heads = inv.where((F.col("invoice_type") == "out") & T.in_period(F.col("invoice_date"), p)).select(
        F.col("id").alias("invoice_id"), "invoice_number", "invoice_date", "state",
        sorted_array(only("lines", "id", "product_code", "amount", "sale_order_id"), "id").alias("lines"))
    lines = unnest(heads, "lines", {"id": "line_id", "product_code": "product_code", "amount": "amount",
                                    "sale_order_id": "sale_order_id"},
                   keep=["invoice_id", "invoice_number", "invoice_date", "state"], outer=True, position="pos")
    orders = so.select(F.col("id").alias("sale_order_id"), "customer_id", "channel_name").dropDuplicates(
        ["sale_order_id"])
    joined = lines.join(orders, "sale_order_id", "left")
    idx = F.coalesce(F.col("pos"), F.lit(1)).cast("int")
    missing = F.col("invoice_number").isNull() | (F.col("invoice_number") == "")
    return joined.select("invoice_id", "invoice_number", "invoice_date", "state", "line_id", "product_code", "amount",
                         "customer_id", "channel_name", idx.alias("idx"), first_row_marker(missing, idx).alias("marker"))


def raw_stock_snapshot(cur: DataFrame) -> DataFrame:
    """The stock snapshot as delivered, for reconciling the overview."""
    return cur
