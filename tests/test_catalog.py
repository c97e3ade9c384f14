"""Catalogue reports without a SQL statement: pivots, the item master and the dense table,
checked against the long forms they are built from and against small hand-built products."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.params import Params
from shelfwise.plans import reports
from shelfwise.sources.schemas import schema_of


def _product(pid, code, active, attrs, costs=(), prices=(), listings=(), root="Home"):
    names = schema_of("products").fieldNames()
    row = dict.fromkeys(names)
    row.update(id=pid, code=code, active=active, category_root_name=root, variant_name=f"v{pid}",
               costs=[{"cost": Decimal(c)} for c in costs],
               list_prices=[{"list_price": Decimal(p)} for p in prices],
               attributes=[{"attribute_name": n, "value": v} for n, v in attrs],
               listings=[dict(channel_name=ch, sku=None, state="active", inventory_level_cutback_type="fixed_quantity",
                              inventory_level_cutback_value=Decimal(v)) for ch, v in listings])
    return tuple(row[n] for n in names)


@pytest.fixture(scope="module")
def small(spark):
    rows = [
        _product(1, " A1 ", True, [("base_color", "red"), ("size", None)], ["1.5"], ["4"], [("web", "2")]),
        _product(2, "A1", False, [("base_color", "blue")], ["2"], ["5"]),
        _product(3, "B2", False, [("sku-group", "g1"), ("sku-group", "g2")]),
        _product(4, "C3", False, []),
        _product(5, None, True, [(None, "x")], root="SERVICE"),
    ]
    return spark.createDataFrame(rows, schema_of("products"))


def test_dense_has_every_product_and_name(small):
    out = C.attributes_dense(small)
    names = {r[0] for r in out.select("attribute_name").distinct().collect()}
    assert names == {"BAse Color", "Size", "SKU Group", "(Blank)"}
    assert out.count() == 5 * 4
    got = {(r.id, r.attribute_name): r.value for r in out.collect()}
    assert got[(1, "Size")] == "(Blank)"
    assert got[(3, "SKU Group")] == "g2"
    assert got[(4, "BAse Color")] == "(Blank)"
    assert got[(5, "(Blank)")] == "x"


def test_slot_pivot_matches_long_form(small):
    p = Params()
    slots = C.attribute_slots(small)
    wide = C.attribute_slot_pivot(small, p)
    back = wide.unpivot(["id", "product_code"], [c for c in wide.columns if c.startswith("Attribute")],
                        "slot", "value").where(F.col("value").isNotNull())
    want = slots.groupBy("id", "product_code", "slot").agg(F.max(F.coalesce("value", F.lit("(Blank)"))).alias("value"))
    assert sorted(back.collect()) == sorted(want.select("id", "product_code", "slot", "value").collect())
    # B2 is one inactive product with two attribute rows, so its code is dropped.
    assert 3 not in {r.id for r in slots.collect()}


def test_name_pivot_columns_and_values(small):
    wide = C.attribute_name_pivot(small, Params())
    assert wide.columns[:2] == ["id", "code"]
    assert set(wide.columns[2:]) == {"(Blank)", "BAse Color", "SKU Group", "Size"}
    row = {r.id: r for r in wide.collect()}
    assert row[3]["SKU Group"] == "g2"
    assert row[1]["Size"] is None
    merch = C.attribute_name_pivot(small, Params(), merch_only=True)
    assert 5 not in {r.id for r in merch.collect()}


def test_product_master_one_row_per_code(small):
    out = C.product_master(small).collect()
    codes = [r.product_code for r in out]
    assert len(codes) == len(set(codes))
    by_code = {r.product_code: r for r in out}
    assert by_code["A1"].product_id == 1 and by_code["A1"].active == "True"
    assert by_code["C3"].active == "False"
    assert set(r.sellable for r in out) <= {"True", "False"}


def test_avg_prices_inflates_cutback_by_fan_out(spark):
    prod = spark.createDataFrame([_product(9, "Z", True, [], ["1", "3"], ["10"], [("web", "5")])],
                                 schema_of("products"))
    row = C.product_avg_prices(prod).collect()[0]
    assert row.cost_price == Decimal("2.00000000")
    assert row.cutback_value == Decimal("10")


def test_pivots_run_on_tables(spark, sf_dir):
    assert reports.attribute_slot_pivot(spark, sf_dir).count() > 0
    assert reports.attribute_name_pivot(spark, sf_dir, dedup=True, merch_only=True).count() > 0
    assert reports.product_master(spark, sf_dir).count() > 0
