"""Properties every data-quality extract keeps: rows of a document are numbered 1..n without
gaps, and the marker sums to the number of documents that carry a key."""

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import reports

EXTRACTS = {
    "dq_customer_shipments": "shipment_id",
    "dq_sales_orders": "order_id",
    "dq_purchase_orders": "po_id",
    "dq_supplier_invoices": "invoice_id",
    "dq_supplier_shipments": "shipment_id",
    "dq_products": "id",
}


@pytest.mark.parametrize("name", sorted(EXTRACTS))
@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_numbering_and_marker(spark, request, name, data):
    folder = request.getfixturevalue(data)
    df = getattr(reports, name)(spark, folder)
    doc = EXTRACTS[name]
    per_doc = df.groupBy(doc).agg(F.count(F.lit(1)).alias("n"), F.min("idx").alias("lo"), F.max("idx").alias("hi"),
                                  F.count_distinct("idx").alias("k"))
    bad = per_doc.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("k") != F.col("n")))
    assert bad.count() == 0
    marked = df.agg(F.sum("marker")).collect()[0][0] or 0
    assert marked == df.where(F.col("marker") == 1).count()
    assert df.where(F.col("marker") == 1).count() == df.where(F.col("idx") == 1).where(F.col("marker") != 0).count()


def test_purchase_extract_keeps_every_period_order(spark, sf_dir):
    from shelfwise.params import Params
    from shelfwise.sources.tables import ErpTables

    p = Params()
    po = ErpTables(spark, sf_dir).purchase_orders
    with_lines = po.where(F.col("purchase_date").between(p.period_start, p.period_end) & (F.size("lines") > 0))
    got = reports.dq_purchase_orders(spark, sf_dir).select("po_id").distinct()
    assert got.count() == with_lines.select("id").distinct().count()


def test_inventory_extract_balances_snapshot(spark, sf_dir):
    from shelfwise.sources.tables import ErpTables

    cur = ErpTables(spark, sf_dir).inventory_current
    want = cur.agg(F.sum("quantity_on_hand")).collect()[0][0]
    got = reports.dq_inventory(spark, sf_dir).agg(F.sum("on_hand")).collect()[0][0]
    assert got == want
