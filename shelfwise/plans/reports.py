"""Single reports as jobs of ``(spark, source_dir, params=None)``.

Each job reads the extracts it needs with their declared schemas and returns
the report as a lazy DataFrame; nothing runs until the caller writes or
collects it.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import accounting as A
from shelfwise.operators import balances as B
from shelfwise.operators import catalog as C
from shelfwise.operators import customers as CU
from shelfwise.operators import forecast as FC
from shelfwise.operators import fulfilment as FU
from shelfwise.operators import inventory as I
from shelfwise.operators import invoicing as IV
from shelfwise.operators import merchandising as M
from shelfwise.operators import purchasing as P
from shelfwise.operators import quality as Q
from shelfwise.operators import sales as S
from shelfwise.operators import tracing as TR
from shelfwise.params import Params
from shelfwise.sources import audit as AU
from shelfwise.sources.sinks import default_output_dir, shared_dir, write_report
from shelfwise.sources.tables import ErpTables, read_table
from shelfwise.streaming import jobs as ST


def report(operator: Callable[..., DataFrame], *tables: str) -> Callable[..., DataFrame]:
    """``operator`` over some extracts as a job of ``(spark, source_dir, params=None)``. Options of the
    operator can be given by name."""
    takes_params = "p" in inspect.signature(operator).parameters

    def job(spark: SparkSession, source_dir: str, params: Params | None = None, **options) -> DataFrame:
        extracts = ErpTables(spark, source_dir)
        if takes_params:
            options["p"] = params or Params()
        return operator(*[extracts[name] for name in tables], **options)

    job.__name__, job.__doc__ = operator.__name__, operator.__doc__
    return job


# Sales and merchandising


sales_lines = report(S.sales_lines, "sales_orders")
daily_product_sales = report(S.daily_product_sales, "sales_orders")
reorder_demand = report(S.reorder_demand, "sales_orders")
order_product_index = report(S.order_product_index, "sales_orders")
order_dates = report(S.order_dates, "sales_orders")
open_order_aging = report(S.open_order_aging, "sales_orders")
margin_analysis = report(S.margin_analysis, "sales_orders")
discount_analysis = report(S.discount_analysis, "sales_orders")
product_order_sales = report(S.product_order_sales, "products", "sales_orders")
sales_line_metrics = report(S.sales_line_metrics, "sales_orders", "shipments")
sales_summary = report(S.sales_summary, "sales_orders")
launch_window_sales = report(S.launch_window_sales, "products", "sales_orders")


# Customers and forecasts


customer_cohorts = report(CU.customer_cohorts, "sales_orders")
products_bought_together = report(CU.products_bought_together, "sales_orders")
demand_forecast = report(FC.demand_forecast, "sales_orders")
repurchase_forecast = report(FC.repurchase_forecast, "sales_orders")
demand_backtest = report(FC.demand_backtest, "sales_orders")


# Documents followed from line to line


order_to_cash = report(TR.order_to_cash, "sales_orders", "shipments", "account_invoices", "journal_entries")
purchase_three_way_match = report(TR.purchase_three_way_match, "purchase_orders", "supplier_shipments", "account_invoices")
supplier_scorecard = report(TR.supplier_scorecard, "purchase_orders", "supplier_shipments")


def document_link_audit(spark: SparkSession, source_dir: str, params: Params | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Write the references between documents that point at nothing, and count them per kind."""
    tables = {name: read_table(spark, source_dir, name) for link in TR.LINKS.values() for name in (link[0], link[4])}
    path = write_report(TR.broken_references(tables), output_dir or default_output_dir(spark), "broken_references", (params or Params()).as_of)
    return TR.link_audit(tables, spark.read.schema("link string, source string, value bigint").parquet(path))


# Ledger


channel_contribution_margin = report(A.channel_contribution_margin, "journal_entries", "account_invoices")
trial_balance = report(B.trial_balance, "journal_entries")


# Inventory


stock_balance_history = report(B.stock_balance_history, "inventory_current", "inventory_moves", "products")
demand_velocity = report(I.demand_velocity, "sales_orders")
current_inventory = report(I.current_inventory, "inventory_current", "inventory_moves")
net_stock_movement = report(I.net_stock_movement, "inventory_moves")
bin_transfers = report(I.bin_transfers, "inventory_moves")
listing_cutbacks = report(I.listing_cutbacks, "products", "inventory_current")
warehouse_aging = report(I.warehouse_aging, "supplier_shipments", "manufacturing_orders", "internal_shipments", "inventory_current", "products")


def aging_bands(spark: SparkSession, source_dir: str, params: Params | None = None) -> DataFrame:
    """Aging bands per product and warehouse, over the warehouse FIFO layers."""
    return I.aging_bands(warehouse_aging(spark, source_dir, params), by_warehouse=True)


inventory_aging = report(I.inventory_aging, "supplier_shipments", "manufacturing_orders", "inventory_current", "products")
fifo_cost_of_goods = report(I.fifo_cost_of_goods, "shipments", "supplier_shipments", "manufacturing_orders")
inventory_overview = report(I.inventory_overview, "inventory_current", "inventory_moves", "sales_orders")


# Purchasing


purchase_order_lines = report(P.purchase_order_lines, "purchase_orders")
supplier_shipment_lines = report(P.supplier_shipment_lines, "supplier_shipments")
receipts_to_po = report(P.receipts_to_po, "supplier_shipments", "purchase_orders")
supplier_lead_time = report(P.supplier_lead_time, "purchase_orders", "supplier_shipments", "products")
over_under_received = report(P.over_under_received, "purchase_orders", "supplier_shipments")
over_under_received_by_line = report(P.over_under_received_by_line, "purchase_orders", "supplier_shipments")
supplier_ranking = report(P.supplier_ranking, "product_suppliers")
product_cost_master = report(P.product_cost_master, "products", "account_invoices", "purchase_orders", "supplier_shipments")
replenishment_plan = report(M.replenishment_plan, "products", "sales_orders", "purchase_orders", "supplier_shipments", "inventory_current", "product_suppliers")
item_master = report(M.item_master, "products", "product_suppliers", "supplier_shipments", "manufacturing_orders", "inventory_current", "purchase_orders")
product_last_prices = report(M.product_last_prices, "products", "account_invoices", "purchase_orders", "supplier_shipments")
initial_markup = report(P.initial_markup, "products", "purchase_orders", "account_invoices")


# Fulfilment and warehouse labour


customer_shipment_lines = report(FU.customer_shipment_lines, "shipments")
order_channels = report(FU.order_channels, "shipments")
worker_hourly_activity = report(FU.worker_hourly_activity, "shipments", "sales_orders")
items_waiting = report(FU.items_waiting, "shipments", "sales_orders", "products", "inventory_current")
packer_targets = report(FU.packer_targets, "shipments", "sales_orders")
shipper_targets = report(FU.shipper_targets, "shipments")
stock_allocation = report(FU.stock_allocation, "shipments", "inventory_current")
items_assigned = report(FU.items_assigned, "shipments", "products")


# Product catalogue


product_dim = report(C.product_dim, "products")
product_dim_dedup_ids = report(C.product_dim_dedup_ids, "products")
product_avg_prices = report(C.product_avg_prices, "products")
product_stock_dim = report(C.product_stock_dim, "products", "inventory_current")
product_master = report(C.product_master, "products")
attributes_long = report(C.attributes_long, "products")
attribute_slots = report(C.attribute_slots, "products")
attribute_slot_pivot = report(C.attribute_slot_pivot, "products")
attribute_name_pivot = report(C.attribute_name_pivot, "products")
attributes_dense = report(C.attributes_dense, "products")


# Invoices


invoice_line_refs = report(IV.invoice_line_refs, "account_invoices")
vendor_invoice_lines = report(IV.vendor_invoice_lines, "account_invoices", "purchase_orders")
paid_invoice_tax = report(IV.paid_invoice_tax, "account_invoices")
invoice_tax = report(IV.invoice_tax, "account_invoices")


# Data-quality extracts


dq_customer_shipments = report(Q.dq_customer_shipments, "shipments")
dq_sales_orders = report(Q.dq_sales_orders, "sales_orders", "shipments")
dq_purchase_orders = report(Q.dq_purchase_orders, "purchase_orders", "supplier_shipments", "manufacturing_orders")
dq_supplier_invoices = report(Q.dq_supplier_invoices, "account_invoices", "purchase_orders")
dq_supplier_shipments = report(Q.dq_supplier_shipments, "supplier_shipments")
dq_products = report(Q.dq_products, "products")
dq_inventory = report(Q.dq_inventory, "inventory_current", "inventory_moves", "sales_orders")


# Streams: each runs its streaming job over what has arrived, then returns the job's table


def stream_target(spark: SparkSession, source_dir: str, name: str, output_dir: str | None = None) -> ST.StreamTarget:
    """The table and checkpoint of stream ``name`` fed from ``source_dir``, under ``output_dir``
    (default: ``streams`` in the session's shared checkpoint folder)."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    base = output_dir or f"{shared_dir(spark)}/streams/{digest}"
    return ST.StreamTarget.under(base, name)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def inventory_moves_stream_dedup(spark: SparkSession, source_dir: str, params: Params | None = None,
                                 output_dir: str | None = None) -> DataFrame:
    target = stream_target(spark, source_dir, "inventory_moves_dedup", output_dir)
    _run(ST.dedup_moves(spark, source_dir, target))
    return spark.read.schema(ST.move_table_schema()).parquet(target.table)


def stock_position_stream(spark: SparkSession, source_dir: str, params: Params | None = None,
                          output_dir: str | None = None) -> DataFrame:
    target = stream_target(spark, source_dir, "stock_positions", output_dir)
    _run(ST.stock_positions(spark, source_dir, target))
    return ST.read_table(spark, target, ST.POSITIONS)


def daily_channel_sales_stream(spark: SparkSession, source_dir: str, params: Params | None = None,
                               output_dir: str | None = None) -> DataFrame:
    target = stream_target(spark, source_dir, "daily_channel_sales", output_dir)
    _run(ST.daily_channel_sales(spark, source_dir, target, params))
    return ST.read_table(spark, target, ST.DAILY_SALES)


def order_fulfilment_stream(spark: SparkSession, source_dir: str, params: Params | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Bring the fulfilment table up to date with the orders and shipments that have arrived, and return it."""
    target = stream_target(spark, source_dir, "order_fulfilment", output_dir)
    _run(ST.order_fulfilment(spark, source_dir, target, params))
    return ST.fulfilment_status(ST.read_table(spark, target, ST.FULFILMENT))


# Extract load check


def extract_load_audit(spark: SparkSession, source_dir: str, params: Params | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Audit every extract, write the audit table for ``as_of`` and return it as written."""
    p = params or Params()
    out = output_dir or default_output_dir(spark)
    path = write_report(AU.extract_load_audit(spark, source_dir), out, "extract_load_audit", p.as_of)
    return spark.read.parquet(path)


product_key_results = report(M.product_key_results, "products", "sales_orders", "inventory_current", "purchase_orders")
