"""Dashboard refreshes: each job computes one dashboard's tables from the extracts and writes
them, returning its main table as written.

Tables go to ``<output_dir>/<table>/as_of=<date>`` as a new version each run
(see :mod:`shelfwise.sources.sinks`); re-running a refresh for the same date
supersedes that date's tables for every reader, and nothing is deleted. The default output folder is under the session's
shared checkpoint folder, so every executor can read what another wrote.

A table that later tables of the same refresh build on (the FIFO layers of the
item master, for instance) is written first and read back, so the later
tables start from stored files instead of recomputing the lineage, and a lost
executor costs a re-read rather than a re-run of the whole plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import accounting as A
from shelfwise.operators import catalog as C
from shelfwise.operators import fulfilment as FU
from shelfwise.operators import inventory as I
from shelfwise.operators import invoicing as IV
from shelfwise.operators import merchandising as M
from shelfwise.operators import purchasing as P
from shelfwise.operators import quality as Q
from shelfwise.operators import sales as S
from shelfwise.params import Params
from shelfwise.sources.sinks import default_output_dir, write_report
from shelfwise.sources.tables import ErpTables


class Refresh:
    """One refresh run: the extracts, the parameters and where its tables go.

    :meth:`write` writes a table now (for tables that later ones read);
    :meth:`later` queues an independent companion table, whose write runs as
    a concurrent Spark job, so small companion tables share the cluster
    instead of queueing one after another. :meth:`done` waits for them and
    re-raises the first failure.
    """

    CONCURRENT_WRITES = 4

    def __init__(self, spark: SparkSession, source_dir: str, params: Params | None, output_dir: str | None):
        self.spark = spark
        self.t = ErpTables(spark, source_dir, check=True)
        self.p = params or Params()
        self.out = output_dir or default_output_dir(spark)
        self._pool = ThreadPoolExecutor(max_workers=self.CONCURRENT_WRITES)
        self._pending = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table as stored."""
        return self.spark.read.parquet(write_report(df, self.out, name, self.p.as_of))

    def later(self, name: str, df: DataFrame) -> None:
        """Queue ``df`` to be written as table ``name`` alongside the other companions."""
        self._pending.append(self._pool.submit(write_report, df, self.out, name, self.p.as_of))

    def done(self, main: DataFrame) -> DataFrame:
        """Wait for the queued tables and return ``main``."""
        try:
            for future in self._pending:
                future.result()
        finally:
            self._pool.shutdown(wait=True)
        return main

    def product_companions(self, merch_only: bool = False) -> None:
        """Product fields and the attribute slot pivot written beside a dashboard's facts."""
        self.later("product_fields", C.product_dim(self.t.products, self.p, merch_only=merch_only))
        self.later("attribute_slot_pivot", C.attribute_slot_pivot(self.t.products, self.p, merch_only=merch_only))


def contribution_margin_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                                output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    return r.done(r.write("contribution_margin", A.contribution_margin(r.t.journal_entries, r.p)))


def journal_summary_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                            output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    main = r.write("journal_lines", A.journal_lines(r.t.journal_entries, r.p))
    r.later("invoice_line_refs", IV.invoice_line_refs(r.t.account_invoices, r.p))
    return r.done(main)


def invoice_analysis_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                             output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    main = r.write("customer_invoice_lines", A.customer_invoice_lines(r.t.account_invoices, r.t.sales_orders, r.p))
    r.later("vendor_invoice_lines", IV.vendor_invoice_lines(r.t.account_invoices, r.t.purchase_orders, r.p))
    r.later("invoice_tax", IV.invoice_tax(r.t.account_invoices, r.p))
    return r.done(main)


def inventory_aging_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                            output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("inventory_aging", I.inventory_aging(t.supplier_shipments, t.manufacturing_orders,
                                                        t.inventory_current, t.products, p))
    r.later("aging_bands", I.aging_bands(main, by_warehouse=False))
    r.later("product_fields", C.product_avg_prices(t.products))
    r.later("attributes_long", C.attributes_long(t.products))
    r.later("attribute_slot_pivot", C.attribute_slot_pivot(t.products, p))
    r.later("attribute_name_pivot", C.attribute_name_pivot(t.products, p))
    r.later("daily_product_sales", S.daily_product_sales(t.sales_orders, p))
    return r.done(main)


def inventory_stock_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                            output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("inventory_overview", I.inventory_overview(t.inventory_current, t.inventory_moves,
                                                              t.sales_orders, p))
    r.later("supplier_lead_time", P.supplier_lead_time(t.purchase_orders, t.supplier_shipments, t.products, p))
    r.later("listing_cutbacks", I.listing_cutbacks(t.products, t.inventory_current, p))
    r.later("reorder_demand", S.reorder_demand(t.sales_orders, p))
    r.later("receipts_to_po", P.receipts_to_po(t.supplier_shipments, t.purchase_orders, p))
    r.later("net_stock_movement", I.net_stock_movement(t.inventory_moves, p))
    r.later("product_fields", C.product_stock_dim(t.products, t.inventory_current, p))
    return r.done(main)


def buildable_master_data_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                                  output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    aging = r.write("inventory_aging", I.inventory_aging(t.supplier_shipments, t.manufacturing_orders,
                                                         t.inventory_current, t.products, p))
    r.later("product_cost_master", P.product_cost_master(t.products, t.account_invoices, t.purchase_orders,
                                                         t.supplier_shipments, p))
    r.later("product_master", C.product_master(t.products))
    main = r.write("item_master", M.item_master(t.products, t.product_suppliers, t.supplier_shipments,
                                                t.manufacturing_orders, t.inventory_current, t.purchase_orders, p, aging))
    r.later("sales_lines", S.sales_lines(t.sales_orders, p))
    r.later("launch_window_sales", S.launch_window_sales(t.products, t.sales_orders, p))
    r.later("daily_product_sales", S.daily_product_sales(t.sales_orders, p))
    r.later("aging_bands", I.aging_bands(aging, by_warehouse=True))
    r.later("attribute_slot_pivot", C.attribute_slot_pivot(t.products, p))
    return r.done(main)


def sales_analysis_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                           output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("sales_line_metrics", S.sales_line_metrics(t.sales_orders, t.shipments, p))
    r.later("customer_invoice_lines", A.customer_invoice_lines(t.account_invoices, t.sales_orders, p))
    r.later("customer_shipment_lines", FU.customer_shipment_lines(t.shipments, p))
    r.later("paid_invoice_tax", IV.paid_invoice_tax(t.account_invoices, p))
    r.product_companions()
    return r.done(main)


def sales_driver_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                         output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("sales_driver", S.sales_driver(t.sales_orders, t.shipments, p))
    r.later("paid_invoice_tax", IV.paid_invoice_tax(t.account_invoices, p))
    r.product_companions()
    return r.done(main)


def merchandise_analysis_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                                 output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("merch_sales_lines", S.merch_sales_lines(t.sales_orders, p))
    r.later("discount_analysis", S.discount_analysis(t.sales_orders, p))
    r.later("margin_analysis", S.margin_analysis(t.sales_orders, p))
    r.later("product_key_results", M.product_key_results(t.products, t.sales_orders, t.inventory_current,
                                                         t.purchase_orders, p))
    r.later("current_inventory", I.current_inventory(t.inventory_current, t.inventory_moves, p))
    r.later("purchase_order_lines", P.purchase_order_lines(t.purchase_orders, p, purchase_only=False))
    r.later("product_fields", C.product_dim_dedup_ids(t.products))
    r.later("attribute_name_pivot", C.attribute_name_pivot(t.products, p, dedup=True, merch_only=True))
    return r.done(main)


def customer_shipment_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                              output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    main = r.write("delivery_performance", FU.delivery_performance(r.t.shipments, r.p))
    r.later("order_channels", FU.order_channels(r.t.shipments))
    return r.done(main)


def dc_operations_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                          output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("shipment_throughput", FU.shipment_throughput(t.shipments, p))
    r.later("bin_transfers", I.bin_transfers(t.inventory_moves, p))
    r.later("order_product_index", S.order_product_index(t.sales_orders, p))
    r.later("attributes_long", C.attributes_long(t.products))
    r.product_companions()
    return r.done(main)


def data_quality_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                         output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("dq_customer_invoices", Q.dq_customer_invoices(t.account_invoices, t.sales_orders, p))
    r.later("dq_customer_shipments", Q.dq_customer_shipments(t.shipments, p))
    r.later("dq_sales_orders", Q.dq_sales_orders(t.sales_orders, t.shipments, p))
    r.later("dq_purchase_orders", Q.dq_purchase_orders(t.purchase_orders, t.supplier_shipments,
                                                       t.manufacturing_orders, p))
    r.later("dq_supplier_invoices", Q.dq_supplier_invoices(t.account_invoices, t.purchase_orders, p))
    r.later("dq_supplier_shipments", Q.dq_supplier_shipments(t.supplier_shipments, p))
    r.later("dq_products", Q.dq_products(t.products))
    r.later("dq_product_attributes", C.attributes_long(t.products, exclude=("Year",)))
    r.later("dq_inventory", Q.dq_inventory(t.inventory_current, t.inventory_moves, t.sales_orders, p))
    r.later("inventory_current", Q.raw_stock_snapshot(t.inventory_current))
    return r.done(main)


def new_product_performance_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                                    output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("new_products", C.new_products(t.products, p))
    r.later("sales_lines", S.sales_lines(t.sales_orders, p))
    r.later("attribute_slots", C.attribute_slots(t.products))
    r.later("attribute_slot_pivot", C.attribute_slot_pivot(t.products, p, merch_only=True))
    r.later("attributes_dense", C.attributes_dense(t.products))
    return r.done(main)


def picker_packer_shipper_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                                  output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("picker_targets", FU.worker_targets(t.shipments, t.sales_orders, p, "picker"))
    r.later("packer_targets", FU.packer_targets(t.shipments, t.sales_orders, p))
    r.later("shipper_targets", FU.shipper_targets(t.shipments, p))
    for role in FU.ROLES:
        r.write(f"{role}_hourly_activity", FU.worker_hourly_activity(t.shipments, t.sales_orders, p, role))
    r.later("shipment_throughput", FU.shipment_throughput(t.shipments, p))
    r.product_companions()
    return r.done(main)


def product_performance_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                                output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("product_performance", M.product_last_prices(t.products, t.account_invoices, t.purchase_orders,
                                                                t.supplier_shipments, p))
    r.later("sales_lines", S.sales_lines(t.sales_orders, p))
    r.later("attribute_slots", C.attribute_slots(t.products))
    r.later("attribute_slot_pivot", C.attribute_slot_pivot(t.products, p, merch_only=True))
    return r.done(main)


def purchase_analysis_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                              output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("purchase_order_lines", P.purchase_order_lines(t.purchase_orders, p))
    r.later("supplier_shipment_lines", P.supplier_shipment_lines(t.supplier_shipments, p))
    r.later("vendor_invoice_lines", IV.vendor_invoice_lines(t.account_invoices, t.purchase_orders, p))
    r.later("over_under_received", P.over_under_received(t.purchase_orders, t.supplier_shipments, p))
    r.product_companions()
    return r.done(main)


def supplier_shipment_analysis_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                                       output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("supplier_shipment_lines", P.supplier_shipment_lines(t.supplier_shipments, p))
    r.later("purchase_order_lines", P.purchase_order_lines(t.purchase_orders, p))
    r.later("vendor_invoice_lines", IV.vendor_invoice_lines(t.account_invoices, t.purchase_orders, p))
    r.later("over_under_received", P.over_under_received(t.purchase_orders, t.supplier_shipments, p))
    r.product_companions()
    return r.done(main)


def waiting_allocation_refresh(spark: SparkSession, source_dir: str, params: Params | None = None,
                               output_dir: str | None = None) -> DataFrame:
    r = Refresh(spark, source_dir, params, output_dir)
    t, p = r.t, r.p
    main = r.write("items_assigned", FU.items_assigned(t.shipments, t.products, p))
    r.later("items_waiting", FU.items_waiting(t.shipments, t.sales_orders, t.products, t.inventory_current, p))
    r.later("order_dates", S.order_dates(t.sales_orders, p))
    r.later("attributes_long", C.attributes_long(t.products))
    r.product_companions()
    return r.done(main)


# Reference SQL (beside the operator modules) stating the main table of each refresh whose main
# table has a fixed definition.
MAIN_TABLE_SQL = {
    "contribution_margin_refresh": "contribution_margin",
    "journal_summary_refresh": "journal_lines",
    "invoice_analysis_refresh": "customer_invoice_lines",
    "merchandise_analysis_refresh": "merch_sales_lines",
    "customer_shipment_refresh": "delivery_performance",
    "dc_operations_refresh": "shipment_throughput",
    "data_quality_refresh": "dq_customer_invoices",
    "new_product_performance_refresh": "new_products",
    "picker_packer_shipper_refresh": "picker_targets",
    "purchase_analysis_refresh": "purchase_order_lines",
    "supplier_shipment_analysis_refresh": "supplier_shipment_lines",
    "waiting_allocation_refresh": "items_assigned",
}

JOBS = (
    contribution_margin_refresh, journal_summary_refresh, invoice_analysis_refresh, inventory_aging_refresh,
    inventory_stock_refresh, buildable_master_data_refresh, sales_analysis_refresh, sales_driver_refresh,
    merchandise_analysis_refresh, customer_shipment_refresh, dc_operations_refresh, data_quality_refresh,
    new_product_performance_refresh, picker_packer_shipper_refresh, product_performance_refresh,
    purchase_analysis_refresh, supplier_shipment_analysis_refresh, waiting_allocation_refresh,
)
