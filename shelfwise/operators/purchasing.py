"""Purchasing reports: order lines, inbound receipts, lead times, costs and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import terms as T
from shelfwise.functions.nested import array_mean, unnest
from shelfwise.params import Params

PO_LIVE_STATES = ("processing", "done")


def purchase_order_lines(po: DataFrame, p: Params, purchase_only: bool = True) -> DataFrame:
    """Lines of purchase orders dated in the period, with supplier, amounts and requested
    dates; only 'purchase' lines unless ``purchase_only`` is off."""
    lines = unnest(
        po.where(T.in_period(F.col("purchase_date"), p)), "lines",
        {"id": "line_id", "line_type": "line_type", "product_code": "product_code", "quantity": "quantity",
         "unit_price": "unit_price", "amount": "amount",
         "requested_shipping_date": "line_requested_shipping_date",
         "requested_delivery_date": "line_requested_delivery_date"},
        keep=[F.col("id").alias("po_id"), "number", "state", "supplier_name", "purchase_date",
              "requested_shipping_date", "requested_delivery_date"],
        outer=False,
    )
    if purchase_only:
        lines = lines.where(F.col("line_type") == "purchase")
    return lines.select("po_id", "number", "state", "supplier_name", "purchase_date", "requested_shipping_date",
                        "requested_delivery_date", "line_id", "product_code", "quantity", "unit_price", "amount",
                        "line_requested_shipping_date", "line_requested_delivery_date")


def supplier_shipment_lines(ss: DataFrame, p: Params) -> DataFrame:
    """Inbound moves coming from suppliers, for shipments created in the period or undated."""
    heads = ss.where(T.utc_date_between(F.col("create_date"), p.period_start, p.period_end) | F.col("create_date").isNull())
    moves = unnest(
        heads, "moves",
        {"state": "move_state", "order_number": "order_number", "order_line_id": "order_line_id",
         "product_code": "product_code", "quantity": "quantity", "unit_price": "unit_price",
         "planned_date": "move_planned_date", "effective_date": "move_effective_date",
         "to_location_type": "to_location_type", "from_location_type": "from_location_type"},
        keep=[F.col("id").alias("shipment_id"), "number", "reference", "supplier_name", "state", "create_date",
              "planned_date", "effective_date", "warehouse_name"],
        outer=False,
    )
    return moves.where(F.col("from_location_type") == "supplier").drop("from_location_type")


def po_line_index(po: DataFrame, live_only: bool = True) -> DataFrame:
    """Purchase line id with its order id, number, supplier, date and product code; by
    default only orders with a known state other than 'cancel'."""
    heads = po.where(F.col("state") != "cancel") if live_only else po
    return unnest(heads, "lines", {"id": "po_line_id", "line_type": "po_line_type", "product_code": "po_product_code",
                                   "quantity": "po_quantity", "unit_price": "po_unit_price"},
                  keep=[F.col("id").alias("po_id"), F.col("number").alias("po_number"),
                        F.col("supplier_name").alias("po_supplier_name"), "purchase_date",
                        F.col("state").alias("po_state")], outer=False)


def po_line_supplier(po: DataFrame) -> DataFrame:
    """Supplier of the purchase order owning each purchase line id, over all orders."""
    return unnest(po, "lines", {"id": "purchase_line_id"}, keep=["supplier_name"], outer=False) \
        .where(F.col("purchase_line_id").isNotNull())


def receipts_to_po(ss: DataFrame, po: DataFrame, p: Params) -> DataFrame:
    """Received units per inbound shipment, purchase line, product and move state since the
    first of this month two years ago, with the non-cancelled purchase order's date."""
    since = p.month_start.replace(year=p.month_start.year - 2)
    heads = ss.where(F.col("create_date") >= F.lit(T.utc_day_instants(since)))
    moves = unnest(heads, "moves", {"order_line_id": "order_line_id", "product_code": "product_code",
                                    "state": "move_state", "quantity": "quantity"},
                   keep=[F.col("id").alias("shipment_id"), "number"], outer=False)
    g = moves.where(F.col("order_line_id").isNotNull()).groupBy(
        "shipment_id", "number", "order_line_id", "product_code", "move_state").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("units"))
    lines = po_line_index(po).select(F.col("po_line_id").alias("order_line_id"), "po_id", "purchase_date")
    return g.join(lines, "order_line_id", "left").select(
        "shipment_id", "number", "order_line_id", "product_code", "move_state", "units", "po_id",
        "purchase_date").distinct()


def _round2_half_away(total: F.Column, n: F.Column) -> F.Column:
    """total / n rounded to 2 places, halves away from zero, in exact integer arithmetic."""
    s = total.cast("decimal(38,0)")
    whole = F.abs(s) * 200 + n
    mag = F.call_function("div", whole - F.pmod(whole, n * 2), n * 2)
    return (F.signum(s) * mag / 100).cast("double")


def supplier_lead_time(po: DataFrame, ss: DataFrame, prod: DataFrame, p: Params) -> DataFrame:
    """Mean days per active product from purchase date, and from shipment creation, to the
    shipment's effective date; one sample per receiving move and matching product."""
    heads = ss.where((F.col("state") != "cancel") & F.col("effective_date").isNotNull())
    moves = unnest(heads, "moves", ["order_line_id"],
                   keep=["effective_date", T.utc_date(F.col("create_date")).alias("ss_created")], outer=False)
    lines = po_line_index(po).select(F.col("po_line_id").alias("order_line_id"), "purchase_date",
                                     F.col("po_product_code").alias("product_code"))
    samples = moves.join(lines, "order_line_id", "inner")
    active = prod.where(F.col("active")).select(F.col("id").alias("prod_id"), F.col("code").alias("product_code"))
    d_po = F.datediff(F.col("effective_date"), F.col("purchase_date"))
    d_ss = F.datediff(F.col("effective_date"), F.col("ss_created"))
    # samples are summed per code first, so a code that many products share isn't joined move by move
    g = samples.groupBy("product_code").agg(
        F.sum(d_po).alias("s_po"), F.count(d_po).alias("n_po"),
        F.sum(d_ss).alias("s_ss"), F.count(d_ss).alias("n_ss")).join(active, "product_code")
    po_mean = F.when(F.col("n_po") > 0, _round2_half_away(F.col("s_po"), F.col("n_po")))
    ss_mean = F.when(F.col("n_ss") > 0, _round2_half_away(F.col("s_ss"), F.col("n_ss")))
    return g.select("prod_id", "product_code", po_mean.alias("avg_lead_time"),
                    po_mean.alias("lead_time_po_purchase"), ss_mean.alias("lead_time_ss_create"))


def receipt_moves(ss: DataFrame) -> DataFrame:
    """Supplier-to-storage moves with a quantity, with their shipment header."""
    moves = unnest(ss, "moves", {"state": "state_mov", "order_line_id": "order_line_id",
                                 "product_code": "product_code", "quantity": "ss_quantity",
                                 "from_location_type": "from_location_type",
                                 "to_location_type": "to_location_type"},
                   keep=[F.col("id").alias("ss_id"), "supplier_name", F.col("effective_date").alias("ss_effective_date")],
                   outer=False)
    return moves.where((F.col("from_location_type") == "supplier") & (F.col("to_location_type") == "storage"))


def over_under_received(po: DataFrame, ss: DataFrame, p: Params) -> DataFrame:
    """Ordered against received quantities: each period purchase line paired with each
    supplier-to-storage receipt of the same product code (exact match), as distinct rows.

    Both sides are reduced to their distinct projected rows before the equi-join, since only
    distinct pairs are reported."""
    lines = unnest(po.where(T.in_period(F.col("purchase_date"), p)), "lines",
                   {"product_code": "product_code", "quantity": "po_quantity"},
                   keep=[F.col("number").alias("po_number"), "purchase_date", "requested_shipping_date"],
                   outer=False).where(F.col("product_code").isNotNull()).distinct()
    rec = receipt_moves(ss).where(F.col("ss_quantity").isNotNull()).select(
        "ss_id", "supplier_name", "product_code", "ss_effective_date", "state_mov", "ss_quantity").distinct()
    pairs = lines.join(rec, "product_code", "inner")
    return pairs.select("po_number", "ss_id", "supplier_name", "product_code", "purchase_date",
                        "requested_shipping_date", "po_quantity", "ss_effective_date", "state_mov", "ss_quantity")


def over_under_received_by_line(po: DataFrame, ss: DataFrame, p: Params) -> DataFrame:
    """Ordered against received units per period purchase line, matching receipts on the
    purchase line link, with the variance (received minus ordered)."""
    lines = unnest(po.where(T.in_period(F.col("purchase_date"), p)), "lines",
                   {"id": "line_id", "product_code": "product_code", "quantity": "ordered"},
                   keep=[F.col("id").alias("po_id"), F.col("number").alias("po_number")], outer=False)
    rec = receipt_moves(ss).where(F.col("order_line_id").isNotNull()).groupBy(
        F.col("order_line_id").alias("line_id")).agg(F.sum("ss_quantity").alias("received"))
    out = lines.join(rec, "line_id", "left")
    received = F.coalesce(F.col("received"), F.lit(0)).cast("decimal(28,4)")
    return out.select("po_id", "po_number", "line_id", "product_code", "ordered", received.alias("received"),
                      (received - F.col("ordered")).cast("decimal(28,4)").alias("variance"))


def supplier_ranking(sup: DataFrame) -> DataFrame:
    """Per product code: its suppliers in priority order (sequence 10 first, then ascending,
    NULL last; ties by minimum order quantity, then name), the first known minimum order
    quantity and the primary supplier. Each supplier counts once, at its best offer."""
    seq, moq, name = F.col("sequence"), F.col("moq"), F.col("supplier_name")
    prio = F.struct(
        F.coalesce(seq != 10, F.lit(True)).alias("a"), seq.isNull().alias("b"), seq.alias("c"),
        moq.isNull().alias("d"), moq.alias("e"),
    )
    best = sup.groupBy("product_code", "supplier_name").agg(F.min(F.struct(prio.alias("p"), moq.alias("moq"))).alias("o"))
    key = F.struct(F.col("o.p").alias("p"), name.isNull().alias("n0"), name.alias("n"))
    g = best.groupBy("product_code").agg(
        F.array_sort(F.collect_list(F.struct(key.alias("k"), name.alias("name")))).alias("ranked"),
        F.min_by(F.col("o.moq"), F.when(F.col("o.moq").isNotNull(), key)).alias("moq"),
        F.min_by(name, key).alias("primary_supplier"),
    )
    names = F.filter(F.transform(F.col("ranked"), lambda r: r["name"]), lambda n: n.isNotNull())
    return g.select("product_code",
                    F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("supplier"),
                    F.col("moq").cast("decimal(18,4)").alias("moq"), "primary_supplier")


def mean_prices(prod: DataFrame) -> DataFrame:
    """Per product id: mean cost and mean list price over its price arrays."""
    return prod.select("id", "code", array_mean(F.col("costs.cost")).alias("cost"),
                       array_mean(F.col("list_prices.list_price")).alias("list_price"))


def last_vendor_invoice_price(inv: DataFrame) -> DataFrame:
    """Per product code: the unit price and date of its latest priced, non-cancelled vendor
    invoice line (latest invoice date, then invoice id, then line id)."""
    lines = unnest(inv.where((F.col("invoice_type") == "in") & (F.col("state") != "cancel")), "lines",
                   {"id": "line_id", "product_code": "product_code", "unit_price": "unit_price"},
                   keep=["id", "invoice_date"], outer=False)
    priced = lines.where(F.col("unit_price").isNotNull() & (F.col("unit_price") != 0) & F.col("product_code").isNotNull())
    key = F.struct("invoice_date", "id", "line_id")
    return priced.groupBy("product_code").agg(
        F.max_by("unit_price", key).alias("last_invoice_price"),
        F.max_by("invoice_date", key).alias("last_invoice_date"))


def last_receipt_price(po: DataFrame, ss: DataFrame) -> DataFrame:
    """Per product code: the price of done receipts, from supplier to storage, on its latest live purchase order (latest
    purchase date, then order id) and the date of its latest done receipt."""
    moves = unnest(ss.where(F.col("state") == "done"), "moves",
                   {"state": "move_state", "order_line_id": "order_line_id", "product_code": "product_code",
                    "unit_price": "unit_price", "effective_date": "move_effective_date",
                    "from_location_type": "from_type", "to_location_type": "to_type"},
                   keep=["effective_date"], outer=False)
    received = (F.col("from_type") == "supplier") & (F.col("to_type") == "storage")
    done = moves.where((F.col("move_state") == "done") & received & F.col("order_line_id").isNotNull())
    lines = po_line_index(po).where(F.col("po_state").isin(*PO_LIVE_STATES)).select(
        F.col("po_line_id").alias("order_line_id"), "po_id", "purchase_date")
    linked = done.join(lines, "order_line_id", "inner")
    date = F.coalesce(F.col("move_effective_date"), F.col("effective_date"))
    key = F.struct("purchase_date", "po_id", date.alias("d"), "order_line_id")
    return linked.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.max_by("unit_price", key).alias("last_receipt_price"),
        F.max(date).alias("last_receipt_date"))


def product_cost_master(prod: DataFrame, inv: DataFrame, po: DataFrame, ss: DataFrame, p: Params) -> DataFrame:
    """One row per product id: mean list price and cost, the latest priced vendor invoice
    price and date, and the latest live purchase order's receipt price and receipt date."""
    base = mean_prices(prod)
    return (base.join(last_vendor_invoice_price(inv), base["code"] == F.col("product_code"), "left").drop("product_code")
            .join(last_receipt_price(po, ss), base["code"] == F.col("product_code"), "left").drop("product_code")
            .select(F.col("id").alias("product_id"), "code", "list_price", "cost", "last_invoice_price",
                    "last_invoice_date", "last_receipt_price", "last_receipt_date"))


def initial_markup(prod: DataFrame, po: DataFrame, inv: DataFrame, p: Params) -> DataFrame:
    """Initial markup per product code: (list - cost) / list x 100 truncated to 2 places, with
    the latest purchase-order price and the latest customer-invoice price."""
    base = mean_prices(prod).groupBy("code").agg(F.avg("list_price").alias("list_price"), F.avg("cost").alias("cost"))
    po_lines = po_line_index(po, live_only=True).where(
        (F.col("po_line_type") == "purchase") & F.col("po_unit_price").isNotNull()).groupBy(
        F.col("po_product_code").alias("code")).agg(
        F.max_by("po_unit_price", F.struct("purchase_date", "po_id", "po_line_id")).alias("last_po_price"))
    sold = unnest(inv.where(F.col("invoice_type") == "out"), "lines",
                  {"id": "line_id", "product_code": "code", "unit_price": "unit_price"},
                  keep=["id", "invoice_date"], outer=False).where(F.col("unit_price").isNotNull())
    inv_last = sold.groupBy("code").agg(
        F.max_by("unit_price", F.struct("invoice_date", "id", "line_id")).alias("last_invoice_price"))
    lp, c = F.col("list_price"), F.col("cost")
    markup = F.when(lp != 0, ((lp - c) / lp * 10000).cast("long") / 100)
    return (base.join(po_lines, "code", "left").join(inv_last, "code", "left")
            .select(F.col("code").alias("product_code"), lp.cast("decimal(22,8)").alias("list_price"),
                    c.cast("decimal(22,8)").alias("cost"), markup.cast("double").alias("initial_markup_pct"),
                    "last_po_price", "last_invoice_price"))
