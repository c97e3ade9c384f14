"""Rules of single reports on a few hand-made rows, with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql.types import StructType

from shelfwise import Params
from shelfwise.operators import catalog, fulfilment, merchandising, purchasing, sales
from shelfwise.sources.schemas import SCHEMAS

DAY = dt.date(2025, 3, 1)


def rows(spark, table, *records):
    """Records with NULL for the fields that they leave out."""

    def fill(kind, value):
        if kind.typeName() == "array":
            return None if value is None else [fill(kind.elementType, v) for v in value]
        if kind.typeName() == "struct":
            return tuple(fill(f.dataType, value.get(f.name)) for f in kind.fields)
        return value

    schema = StructType.fromDDL(SCHEMAS[table])
    return spark.createDataFrame([fill(schema, r) for r in records], schema)


def test_codes_are_trimmed_before_purchases_are_summed(spark):
    line = {"line_type": "purchase", "quantity": D(5), "amount": D(50)}
    lines = [line | {"product_code": " A\t"}, line | {"product_code": "A"}, line | {"product_code": "A", "line_type": "comment"}]
    found = merchandising.open_purchases(rows(spark, "purchase_orders", {"id": 1, "state": "processing", "lines": lines})).collect()
    assert [(r["product_code"], r["open_po_units"], r["open_po_amount"]) for r in found] == [("A", 10, 100)]


def test_stock_of_all_products_of_a_code_counts(spark):
    products = rows(spark, "products", {"id": 1, "code": "A"}, {"id": 2, "code": "A"}, {"id": 3, "code": None})
    stock = rows(spark, "inventory_current", *[{"product_id": i, "quantity_available": D(i)} for i in (1, 2, 2, 3)])
    assert [tuple(r) for r in fulfilment.available_by_code(products, stock).collect()] == [("A", D(5))]


def test_product_tables_count_stock_of_all_products_of_a_code(spark):
    costs = [{"cost": D(2)}]
    products = rows(spark, "products", *[{"id": i, "code": code, "active": i != 2, "costs": costs} for i, code in ((1, "A"), (2, " A\t"), (3, None))])
    stock = rows(spark, "inventory_current", *[{"product_id": i, "quantity_on_hand": D(i), "quantity_available": D(i - 1)} for i in (1, 2, 2, 3)])
    none = {t: rows(spark, t) for t in ("sales_orders", "purchase_orders")}
    results = merchandising.product_key_results(products, none["sales_orders"], stock, none["purchase_orders"], Params())
    found = {r["id"]: (r["on_hand"], r["available"], r["stock_value"]) for r in results.collect()}
    assert found == {1: (5, 2, 10), 3: (3, 2, 6)}


def test_every_attribute_has_a_slot(spark):
    attributes = [{"attribute_name": f"n{i:02}", "value": "x"} for i in range(25)]
    attributes += [{"attribute_name": "n00", "value": "z"}, {"attribute_name": None, "value": "no name"}]
    row = catalog.product_attribute_slots(rows(spark, "products", {"id": 1, "attributes": attributes})).first()
    assert (row["attribute_0"], row["attribute_1"], row["attribute_25"]) == ("(Blank): no name", "n00: z", "n24: x")


def test_early_launches_stay_and_returns_leave_the_discount(spark):
    launched = dt.datetime(2023, 7, 1)
    products = rows(spark, "products", {"id": 1, "code": "A", "create_date": launched})
    line = {"product_code": "A", "list_price": D(10), "unit_price": D(8), "untaxed_amount_cpny_ccy_cache": D(-8)}
    lines = [line | {"line_type": "sale", "quantity": D(3)}, line | {"line_type": "return", "quantity": D(-1)}]
    orders = rows(spark, "sales_orders", {"id": 7, "order_id": None, "order_date": dt.date(2023, 7, 2), "state": "done", "lines": lines})
    row = sales.launch_window_sales(products, orders, Params()).first()
    assert (row["gross_units"], row["returned_units"], row["returns"], row["discount"]) == (3, 1, 8, 6)
    assert {r["sales_order_id"] for r in sales.order_product_index(orders, Params()).collect()} == {7}


def test_receipt_price_needs_a_live_order_and_a_supplier(spark):
    orders = rows(
        spark,
        "purchase_orders",
        *[{"id": i, "state": state, "purchase_date": DAY + dt.timedelta(i), "lines": [{"id": i}]} for i, state in ((1, "done"), (2, "confirmed"), (3, "done"))],
    )
    move = {"state": "done", "product_code": "A", "from_location_type": "supplier", "to_location_type": "storage", "effective_date": DAY}
    moves = [move | {"order_line_id": i, "unit_price": D(i)} for i in (1, 2)]
    moves.append(move | {"order_line_id": 3, "unit_price": D(3), "from_location_type": "customer"})
    found = purchasing.last_receipt_price(orders, rows(spark, "supplier_shipments", {"id": 1, "state": "done", "moves": moves}))
    assert [(r["product_code"], r["last_receipt_price"]) for r in found.collect()] == [("A", D(1))]


def test_orders_are_counted_once_per_order_id(spark):
    line = {"line_type": "sale", "product_code": "A", "quantity": D(1), "list_price": D(10), "unit_price": D(8)}
    order = {"order_date": DAY, "state": "done", "customer_name": "Ann", "lines": [line, line | {"product_code": "a"}]}
    orders = rows(
        spark, "sales_orders", order | {"id": 1, "order_id": 7}, order | {"id": 1, "order_id": 7}, order | {"id": 2, "order_id": 7},
        order | {"id": 3, "order_id": 8, "lines": [line | {"line_type": "return"}, line]}, order | {"id": 4}, order | {"id": 7},
        order | {"id": 5, "order_id": 9, "state": "cancel"}, order | {"id": 6, "order_id": 10, "customer_name": None},
        order | {"id": 8, "order_id": 11, "lines": [line | {"product_code": None}]}, order | {"id": 9, "order_id": 12, "lines": []})
    p = Params(as_of=DAY)
    for report in (sales.margin_analysis, sales.discount_analysis):
        found = {(r["prod_code"], r["customer_name"]): (r["products"], r["orders"], r["quantity"], r["product_sales"]) for r in report(orders, p).collect()}
        assert found == {("a", "Ann"): (1, 2, 9, 90), ("a", None): (1, 1, 2, 20), (None, "Ann"): (0, 0, 0, 0)}


@pytest.mark.parametrize("report", [sales.margin_analysis, sales.discount_analysis])
def test_counting_orders_takes_no_shuffle_of_its_own(spark, report):
    plan = report(rows(spark, "sales_orders"), Params())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
