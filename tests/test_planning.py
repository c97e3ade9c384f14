"""Planning, tracing and balance reports on a few made-up documents, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from shelfwise import Params
from shelfwise.operators import accounting, balances, customers, forecast, fulfilment, inventory, merchandising, sales, tracing
from tests.test_report_rules import rows

P = Params(as_of=dt.date(2025, 3, 31), years=1)
MAR = dt.date(2025, 3, 10)


def tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def sale(i, day, lines, **fields):
    header = {"id": i, "order_date": day, "state": "done", "customer_id": 1, "channel_name": "Web"}
    return header | fields | {"lines": [{"line_type": "sale", "product_code": "A", "list_price": D(10)} | line for line in lines]}


def test_a_line_with_several_shipments_invoices_and_postings_gives_one_row(spark):
    orders = rows(spark, "sales_orders", sale(1, MAR, [{"id": 11, "quantity": D(5)}, {"id": 12, "quantity": None}]), sale(2, MAR, [{"id": 13}], state="cancel"))
    move = {"move_type": "outgoing", "order_line_id": 11}
    shipments = rows(spark, "shipments", *[{"id": i, "state": s, "moves": [move | {"quantity": D(2)}]} for i, s in ((1, "done"), (2, "done"), (3, "waiting"))])
    bill = {"quantity": D(1), "amount": D(10), "sale_line_id": 11}
    invoices = rows(spark, "account_invoices", *[{"id": i, "invoice_type": "out", "state": s, "lines": [bill | {"id": 20 + i}]} for i, s in ((1, "paid"), (2, "draft"), (3, "cancel"), (4, None))])
    line = {"account_core_type": "INCOME", "credit": D(4), "debit": None}
    ledger = rows(spark, "journal_entries", {"number": "a", "state": "posted", "lines": [line | {"invoice_line_id": i} for i in (21, 21, 22, 23)]})
    found = tuples(tracing.order_to_cash(orders, shipments, invoices, ledger, P))
    assert found == [(1, 11, MAR, "Web", "A", 5, 4, 2, 20, 12, 1, 2, 8), (1, 12, MAR, "Web", "A", 0, 0, 0, 0, 0, 0, 0, 0)]


def test_each_match_status(spark):
    lines = [{"id": i, "line_type": "purchase", "quantity": D(4), "unit_price": D(2)} for i in range(1, 6)]
    orders = rows(spark, "purchase_orders", {"id": 1, "state": "done", "purchase_date": MAR, "lines": lines})
    move = {"from_location_type": "supplier", "to_location_type": "storage", "quantity": D(2)}
    receipts = rows(spark, "supplier_shipments", {"id": 1, "state": "done", "moves": [move | {"order_line_id": i} for i in range(1, 6) for _ in "ab"]})
    billed = {2: (D(5), D(10)), 3: (D(4), D("8.02")), 4: (D(3), D(6)), 5: (D(4), D("8.01"))}
    bills = [{"id": i, "purchase_line_id": i, "quantity": q, "amount": a} for i, (q, a) in billed.items()]
    invoices = rows(spark, "account_invoices", {"id": 1, "invoice_type": "in", "state": "posted", "lines": bills})
    found = tuples(tracing.purchase_three_way_match(orders, receipts, invoices, P), "line_id", "received", "match_status")
    assert found == [(1, 4, "unbilled"), (2, 4, "overbilled"), (3, 4, "price differs"), (4, 4, "underbilled"), (5, 4, "matched")]


def test_spellings_of_a_supplier_are_one(spark):
    line = {"line_type": "purchase", "quantity": D(10), "amount": D(20), "requested_delivery_date": MAR + dt.timedelta(10)}
    names = [(1, "Acme  Ltd"), (2, " ACME ltd\t"), (3, " "), (4, None)]
    orders = rows(spark, "purchase_orders", *[{"id": i, "state": "done", "purchase_date": MAR, "supplier_name": n, "lines": [line | {"id": i}]} for i, n in names])
    move = {"from_location_type": "supplier", "to_location_type": "storage", "quantity": D(5)}
    days = [(1, 1, 8), (2, 1, 12), (3, 2, 10)]
    receipts = rows(spark, "supplier_shipments", *[{"id": i, "state": "done", "effective_date": MAR + dt.timedelta(d), "moves": [move | {"order_line_id": o}]} for i, o, d in days])
    assert tuples(tracing.supplier_scorecard(orders, receipts, P)) == [("acme ltd", 2, 20, 40, 15, 0.75, 2 / 3, 10.0), (None, 2, 20, 40, 0, 0.0, None, None)]


def test_months_without_buyers_are_in_the_grid(spark):
    orders = rows(spark, "sales_orders", *[sale(i, dt.date(2025, m, 5), [{"quantity": D(q)}], customer_id=c) for i, m, c, q in ((1, 1, 7, 1), (2, 1, 8, 2), (3, 3, 7, 3), (4, 3, 9, 1))])
    jan, march = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert tuples(customers.customer_cohorts(orders, P)) == [(jan, 0, 2, 2, 30, 1.0), (jan, 1, 2, 0, 0, 0.0), (jan, 2, 2, 1, 30, 0.5), (march, 0, 1, 1, 10, 1.0)]


def test_pairs_in_one_order(spark):
    baskets = [(1, "ABA"), (2, "AB"), (3, "A"), (4, "C")]
    orders = rows(spark, "sales_orders", *[sale(i, MAR, [{"product_code": f" {c}"} for c in codes]) for i, codes in baskets])
    assert tuples(customers.products_bought_together(orders, P)) == [("A", "B", 2, 3, 2, 2 / 3, 1.0, 2 * 4 / 6)]


def test_stock_is_rolled_back_from_the_snapshot(spark):
    stock = rows(spark, "inventory_current", {"product_id": 1, "warehouse_id": 1, "quantity_on_hand": D(10)}, {"product_id": 1, "warehouse_id": 1, "quantity_on_hand": None})
    moves = [(1, None, 1, 4, MAR), (1, None, 1, 4, MAR), (2, 1, 2, 3, dt.date(2025, 2, 1)), (3, 1, 1, 9, MAR), (4, None, 1, 8, dt.date(2025, 4, 1))]
    log = rows(spark, "inventory_moves", *[{"id": i, "product_id": 1, "state": "done", "from_warehouse": f, "to_warehouse": t, "quantity_in_default_uom": D(q), "effective_date": d} for i, f, t, q, d in moves])
    products = rows(spark, "products", {"id": 1, "costs": [{"cost": D(1)}, {"cost": D(2)}, {"cost": None}]})
    found = balances.stock_balance_history(stock, log, products, P).where("month_end >= '2025-01-31'")
    jan, feb, march = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)
    assert tuples(found)[:6] == [(1, 1, jan, 0, 0, 9, 13.5), (1, 1, feb, 0, 3, 6, 9.0), (1, 1, march, 4, 0, 10, 15.0), (1, 2, jan, 0, 0, -3, -4.5), (1, 2, feb, 3, 0, 0, 0.0), (1, 2, march, 0, 0, 0, 0.0)]


def test_every_month_balances(spark):
    line = {"account_code": "1", "debit": D(2), "credit": None}
    days = [dt.date(2020, 1, 1), dt.date(2025, 2, 3), dt.date(2025, 2, 4)]
    ledger = rows(spark, "journal_entries", *[{"number": str(d), "date": d, "state": "posted", "lines": [line]} for d in days])
    found = tuples(balances.trial_balance(ledger, P).where("month >= '2025-01-01'"))
    assert [r[2:] for r in found] == [(-2, 0, 0, -2), (-2, 4, 0, -6), (-6, 0, 0, -6)]


def test_ledger_lines_belong_to_the_channel_that_they_bill(spark):
    bills = rows(spark, "account_invoices", {"id": 1, "lines": [{"id": 5, "sale_order_channel_name": "Web"}]})
    lines = [{"account_code": "40010", "credit": D(9), "invoice_line_id": 5}, {"account_code": "40020", "debit": D(2), "invoice_line_id": 5}, {"account_code": "50010", "debit": D(4)}, {"account_code": "40010 ", "credit": D(99)}]
    ledger = rows(spark, "journal_entries", {"number": "a", "date": MAR, "state": "posted", "lines": lines})
    month = dt.date(2025, 3, 1)
    assert tuples(accounting.channel_contribution_margin(ledger, bills, P)) == [(month, "Web", 9, -2, 7, 0, 0, 0, 7), (month, None, 0, 0, 0, -4, 0, 0, -4)]


def test_urgent_shipments_take_stock_first(spark):
    def waiting(i, priority, day, units):
        move = {"move_type": "picking", "state": "draft", "product_code": "A", "quantity": D(units)}
        return {"id": i, "state": "waiting", "priority": priority, "planned_date": day, "moves": [move]}

    shipments = rows(spark, "shipments", waiting(1, None, MAR, 1), waiting(2, "0", MAR, 4), waiting(3, "2", MAR, 3), waiting(4, "0", MAR - dt.timedelta(1), 2))
    stock = rows(spark, "inventory_current", {"product_id": 1, "product_code": "A", "quantity_available": D(8)})
    found = tuples(fulfilment.stock_allocation(shipments, stock, P), "shipment_id", "allocated", "short", "ships_complete")
    assert found == [(1, 0, 1, False), (2, 3, 1, False), (3, 3, 0, True), (4, 2, 0, True)]


def test_what_to_reorder(spark):
    product = {"active": True, "purchasable": True}
    products = rows(spark, "products", product | {"id": 1, "code": " A"}, product | {"id": 2, "code": "B"}, product | {"id": 3, "code": "C", "active": False})
    orders = rows(spark, "sales_orders", sale(1, MAR, [{"quantity": D(90)}]))
    bought = rows(spark, "purchase_orders", {"id": 1, "state": "done", "purchase_date": MAR - dt.timedelta(11), "lines": [{"id": 1, "product_code": "A "}]},
                  {"id": 2, "state": "confirmed", "lines": [{"line_type": "purchase", "product_code": "A", "quantity": D(3)}]})
    days = [MAR, MAR + dt.timedelta(1), MAR + dt.timedelta(1)]
    receipts = rows(spark, "supplier_shipments", *[{"id": i, "state": "done", "effective_date": d, "moves": [{"order_line_id": 1}]} for i, d in enumerate(days)])
    stock = rows(spark, "inventory_current", {"product_id": 1, "product_code": "A", "quantity_available": D(4)})
    offers = rows(spark, "product_suppliers", {"product_code": "A", "supplier_name": "Acme", "sequence": 10, "moq": D(50)})
    found = tuples(merchandising.replenishment_plan(products, orders, bought, receipts, stock, offers, P))
    # lead time (11 + 12 + 12) / 3 = 11.67 days: 90 * 18.67 / 90 = 18.67 units, rounded up
    assert found == [("A", 90, D("11.67"), 19, 4, 3, "Acme", 50, 50), ("B", 0, None, None, 0, 0, None, None, None)]


def test_item_master_columns(spark):
    listing = {"inventory_level_cutback_value": D("5.5000")}
    listings = [listing | {"channel_name": "Web"}, listing | {"channel_name": "Shop", "inventory_level_cutback_value": D(20)}, listing | {"channel_name": "Web"}]
    day = dt.datetime(2024, 1, 2, 12)
    products = rows(spark, "products", {"id": 1, "code": "A ", "active": False, "create_date": day, "costs": [{"cost": D(2)}], "list_prices": [{"list_price": D(7)}]},
                    {"id": 2, "code": "A", "active": True, "costs": [{"cost": D(3)}], "listings": listings}, {"id": 3, "code": "B"})
    offers = rows(spark, "product_suppliers", {"product_code": " A", "supplier_name": "Acme", "sequence": 10, "moq": D(50)})
    move = {"state": "done", "product_code": "A", "from_location_type": "supplier", "to_location_type": "storage", "order_id": 1, "cost_price": D(1)}
    moves = [move | {"quantity": D(q), "quantity_in_default_uom": D(q), "effective_date": d} for q, d in ((6, MAR), (4, MAR), (9, MAR - dt.timedelta(5)))]
    receipts = rows(spark, "supplier_shipments", {"id": 1, "state": "done", "create_date": dt.datetime(2025, 3, 1), "effective_date": MAR, "warehouse_code": "W", "moves": moves})
    stock = rows(spark, "inventory_current", {"product_id": 1, "product_code": "A", "warehouse_code": "W", "quantity_on_hand": D(8), "quantity_available": D(0)})
    line = {"line_type": "purchase", "product_code": "A", "quantity": D(10), "unit_price": D("1.5")}
    bought = rows(spark, "purchase_orders", {"id": 1, "state": "confirmed", "lines": [line]})
    items = merchandising.item_master(products, offers, receipts, rows(spark, "manufacturing_orders"), stock, bought, P)
    first, second = sorted(items.collect())
    amounts = {"quantity_on_hand": (8, 56, 24), "quantity_available": (0, 0, 0), "quantity_outbound": (None,) * 3, "quantity_inbound": (None,) * 3, "on_order": (10, 70, 15), "last_received": (6, 42, 18), "ltd_received": (19, 133, 57)}
    assert tuple(first) == ("A", True, day.date(), "Acme", 50, "Out of Stock", "Shop: 20, Web: 5.5", 8, 0, 0, 0, *[v for own in amounts.values() for v in own])
    assert tuple(second) == ("B", False, None, None, None, "In Stock", *[None] * 26)


def test_subtotals_and_last_year(spark):
    orders = rows(spark, "sales_orders", sale(1, MAR, [{"quantity": D(1), "product_category": "X"}, {"quantity": D(2)}]), sale(2, dt.date(2024, 3, 31), [{"quantity": D(4)}]))
    found = {tuple(r)[1:4]: tuple(r)[4:] for r in sales.sales_summary(orders, P).where("month = '2025-03-01'").collect()}
    assert found[None, None, None] == (1, 1, 3, 30, 40) and found["Web", "X", "(Blank)"] == (1, 1, 1, 10, 0) and len(found) == 12


def test_orders_and_customers_count_once_in_each_subtotal(spark):
    x, y = {"quantity": D(1), "product_category": "X"}, {"quantity": D(1), "product_category": "Y"}
    placed = [sale(1, MAR, [x, y, x]) | {"customer_id": 7}, sale(2, MAR, [y]) | {"customer_id": 7, "channel_name": "Shop"}, sale(3, MAR, [x]) | {"customer_id": None}]
    orders = rows(spark, "sales_orders", *placed, placed[0])
    summary = sales.sales_summary(orders, P)
    found = {tuple(r)[1:4]: tuple(r)[4:7] for r in summary.collect()}
    assert found[None, None, None] == (3, 1, 5) and found[None, "X", None] == (2, 1, 3) and found[None, "Y", None] == (2, 1, 2)
    assert found["Web", None, None] == (2, 1, 4) and found["Web", "Y", "(Blank)"] == (1, 1, 1) and found["Shop", None, None] == (1, 1, 1)
    # only sums are repeated for the subtotals, not orders or customers
    repeated = [line for line in summary._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert repeated and not any(f"{key}#" in line for line in repeated for key in (" id", ",id", "customer_id"))


def test_steady_demand_is_forecast_and_later_orders_have_no_influence(spark):
    days = [P.as_of - dt.timedelta(7 * k) for k in range(52)]
    steady = [sale(k, d, [{"product_code": c, "quantity": D(q)} for c, q in (("A", 6), (" B", 2), ("C", 1), ("Ship", 9))]) for k, d in enumerate(days)]
    past = rows(spark, "sales_orders", *steady)
    future = past.unionByName(rows(spark, "sales_orders", sale(99, P.as_of + dt.timedelta(3), [{"quantity": D(1000)}])))
    found = {(r[0], r[1]): r[2] for r in forecast.demand_forecast(future, P, weeks=2).collect()}
    weeks = [P.as_of + dt.timedelta(1), P.as_of + dt.timedelta(8)]
    assert set(found) == {(c, w) for c in "ABC" for w in weeks}
    assert all(abs(found[c, w] - q) < 1e-6 for c, q in (("A", 6), ("B", 2), ("C", 1)) for w in weeks)
    assert forecast.demand_forecast(past.limit(0), P).count() == 0
    judged = forecast.demand_backtest(past, P, weeks=2).collect()
    assert len(judged) == 2 and all(abs(r["forecast"] - r["sold"]) < 0.05 for r in judged)


def test_broken_references_are_set_aside(spark):
    tables = {t: rows(spark, t) for link in tracing.LINKS.values() for t in (link[0], link[4])}
    order = sale(1, MAR, [{"id": 11, "product_id": 5}])
    tables["sales_orders"] = rows(spark, "sales_orders", order, order)
    tables["shipments"] = rows(spark, "shipments", {"id": 3, "moves": [{"order_id": 1, "order_line_id": 11}, {"order_id": 2}, {"order_id": None}]})
    broken = tracing.broken_references(tables)
    assert tuples(broken) == [("sales_orders.lines.product_id", "1", 5), ("shipments.moves.order_id", "3", 2)]
    found = {r[0]: tuple(r)[1:] for r in tracing.link_audit(tables, broken).collect()}
    assert found["shipments.moves.order_id"] == (3, 1, 1, 0.5) and found["shipments.moves.order_line_id"] == (3, 2, 0, 0.0)
    assert found["sales_orders.lines.product_id"] == (1, 0, 1, 1.0) and found["inventory_current.product_id"] == (0, 0, 0, None)


def test_goods_cost_what_they_did_on_receipt(spark):
    move = {"product_code": "A", "from_location_type": "supplier", "to_location_type": "storage", "order_id": 1}
    bought = [(1, [(2, 10), (2, 20), (1, None)]), (5, [(4, 7)])]
    receipts = rows(spark, "supplier_shipments", *[{"id": d, "state": "done", "effective_date": dt.date(2025, 3, d), "moves": [move | {"quantity": D(q), "cost_price": c and D(c)} for q, c in own]} for d, own in bought])
    out = {"move_type": "outgoing", "product_code": "A", "unit_price": D(30)}
    shipments = rows(spark, "shipments", *[{"id": i, "state": "done", "shipped_at": dt.datetime(2025, 3, i), "moves": [out | {"quantity": D(q)}]} for i, q in ((2, 3), (3, 4), (4, 5))])
    found = tuples(inventory.fifo_cost_of_goods(shipments, receipts, rows(spark, "manufacturing_orders"), P), "shipment_id", "units", "revenue", "cost", "uncosted_units")
    # 5 units at 15, then 4 at 7; the last 3 of 12 were never received
    assert found == [(2, 3, 90, 45.0, 0), (3, 4, 120, 44.0, 0), (4, 5, 150, 14.0, 3)]


def test_frequent_customers_are_likelier_to_return(spark):
    often = [sale(k, P.as_of - dt.timedelta(30 * k), [{"quantity": D(1)}], customer_id=c) for c in range(60) for k in range(20)]
    once = [sale(1000 + c, P.as_of - dt.timedelta(100 + c % 400), [{"quantity": D(1)}], customer_id=c) for c in range(100, 400)]
    history = [o | {"id": i} for i, o in enumerate(often + once)]
    found = {r["customer_id"]: r["probability"] for r in forecast.repurchase_forecast(rows(spark, "sales_orders", *history), P).collect()}
    assert min(found[c] for c in range(60)) > 0.7 > 0.3 > max(v for c, v in found.items() if c >= 100)
    later = rows(spark, "sales_orders", *history, sale(9999, P.as_of + dt.timedelta(1), [{"quantity": D(1)}], customer_id=399))
    assert {r["customer_id"]: r["probability"] for r in forecast.repurchase_forecast(later, P).collect()} == found
