"""FIFO layers: the chunked running totals equal a plain per-key window, on the tables and on
made-up receipts where one product takes most rows over many days and documents."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.running import running_sums
from shelfwise.operators import inventory as I
from shelfwise.params import Params
from shelfwise.plans import reports
from shelfwise.sources.tables import ErpTables


def _plain(df, keys, order, value):
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).alias("seq_w"),
                     F.sum(value).over(w).alias("run_w"))


def test_running_sums_match_window_on_skewed_rows(spark):
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(3000):
        rows.append(("HOT", "W1", start + dt.timedelta(days=i % 400), i, Decimal(i % 7 - 1)))
    for i in range(50):
        rows.append((None, "W1", None if i % 5 == 0 else start, i if i % 3 else None, Decimal(2)))
        rows.append(("COLD", None, start + dt.timedelta(days=i), 5000 + i, None))
    df = spark.createDataFrame(rows, "k string, w string, d date, doc bigint, q decimal(18,4)")
    order = [F.col("d").asc_nulls_first(), F.col("doc").asc_nulls_first(), F.col("q").asc_nulls_first()]
    got = running_sums(df, ["k", "w"], order, {"__day": F.col("d"), "__block": F.floor(F.col("doc") / 16)},
                       {"seq": F.lit(1), "run": F.coalesce("q", F.lit(0))})
    want = _plain(df, ["k", "w"], order, F.coalesce("q", F.lit(0)))
    key = ["k", "w", "d", "doc", "q"]
    assert _norm([(*[r[c] for c in key], r.seq, r.run) for r in got.collect()]) == \
        _norm([(*[r[c] for c in key], r.seq_w, r.run_w) for r in want.collect()])


def _layers_plain(spark, folder):
    """The FIFO quantities from one window per product and warehouse."""
    p = Params()
    t = ErpTables(spark, folder)
    rcpt = I.receipts(t.supplier_shipments, t.manufacturing_orders, t.internal_shipments, p)
    stock = I.stock_by_warehouse(t.inventory_current)
    keys = ["product_code", "warehouse_code"]
    base = rcpt.join(stock, keys, "left")
    order = [F.col("receipt_date").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
             F.col("quantity").asc_nulls_first(), F.col("cost_price").asc_nulls_first()]
    w = Window.partitionBy(*keys).orderBy(*order)
    qty0 = F.coalesce(F.col("quantity"), F.lit(0))
    run = base.withColumn("running_total", F.sum(qty0).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = run.withColumn("sold", F.max("running_total").over(Window.partitionBy(*keys))
                         - F.coalesce(F.col("quantity_on_hand"), F.lit(0)))
    rest = F.col("running_total") > F.col("sold")
    run = run.withColumn("first", F.min(F.when(rest, F.row_number().over(w))).over(Window.partitionBy(*keys)))
    run = run.withColumn("seq", F.row_number().over(w))
    final = (F.when(~rest, F.lit(None)).when(F.col("seq") == F.col("first"), F.col("running_total") - F.col("sold"))
             .otherwise(F.col("quantity")))
    return run.select("doc_id", *keys, "receipt_date", "quantity", final.cast("decimal(28,4)").alias("final_quantity"))


def _norm(rows):
    return sorted(tuple((v is None, v) for v in r) for r in rows)


def _compare(spark, folder):
    got = reports.warehouse_aging(spark, folder).where(F.col("doc_id").isNotNull()).select(
        "doc_id", "product_code", "warehouse_code", "receipt_date", "quantity", "final_quantity")
    want = _layers_plain(spark, folder)
    assert _norm(got.collect()) == _norm(want.collect())


def test_layers_match_plain_window(spark, sf_dir):
    _compare(spark, sf_dir)


def test_layers_match_plain_window_on_odd_rows(spark, odd_dir):
    _compare(spark, odd_dir)
