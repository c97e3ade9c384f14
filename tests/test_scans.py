"""Reports read only the nested fields that they need, and their date ranges reach the scan."""

import re

import pytest

from shelfwise.plans import reports

#: Report: a nested field that it has no use for, and a column whose range must be pushed.
SCANS = {
    "supplier_shipment_lines": ("weight", "create_date"),
    "receipts_to_po": ("cost_price", "create_date"),
    "paid_invoice_tax": ("unit_price", "invoice_date"),
    "dq_supplier_invoices": ("unit_price", "invoice_date"),
    "worker_hourly_activity": ("product_template_name", "picked_at"),
    "packer_targets": ("unit_price", "packed_at"),
    "shipper_targets": ("unit_price", "shipped_at"),
    "order_to_cash": ("gross_profit_cpny_ccy_cache", "order_date"),
    "demand_forecast": ("list_price", "order_date"),
}


@pytest.mark.parametrize("name", SCANS)
def test_scan_is_pruned_and_filtered(spark, sf_dir, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    unused, ranged = SCANS[name]
    plan = getattr(reports, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas and all(unused not in schema for schema in schemas)
    assert any(f"GreaterThanOrEqual({ranged}" in pushed or f"GreaterThan({ranged}" in pushed for pushed in re.findall(r"PushedFilters: \[[^\]]*\]", plan))
