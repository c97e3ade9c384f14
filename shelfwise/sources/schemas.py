"""Declared schemas of the twelve ERP extract tables, as Spark DDL.

Money and quantities are DECIMAL(18,4), instants are UTC timestamps and
calendar days are DATE. Reading with a declared schema means no inference
pass over the files and a loud failure when an extract drifts.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SALES_ORDER_LINE = (
    "STRUCT<id: BIGINT, line_type: STRING, product_id: BIGINT, product_code: STRING, "
    "product_name: STRING, product_category: STRING, return_reason: STRING, "
    "quantity: DECIMAL(18,4), list_price: DECIMAL(18,4), unit_price: DECIMAL(18,4), "
    "untaxed_amount_cpny_ccy_cache: DECIMAL(18,4), cost_price_cpny_ccy_cache: DECIMAL(18,4), "
    "gross_profit_cpny_ccy_cache: DECIMAL(18,4)>"
)

SCHEMAS: dict[str, str] = {
    "sales_orders": (
        "id BIGINT, order_id BIGINT, order_number STRING, order_date DATE, create_date TIMESTAMP, "
        "state STRING, channel_name STRING, channel_code STRING, channel_segment STRING, "
        "warehouse STRING, warehouse_name STRING, warehouse_id BIGINT, customer_id BIGINT, "
        "customer_name STRING, sales_person_name STRING, shipping_start_date DATE, "
        "shipping_end_date DATE, shipment_address_city STRING, shipment_address_zip STRING, "
        "shipment_region_code STRING, shipment_region_name STRING, shipment_country_code STRING, "
        "shipment_country_name STRING, invoice_address_city STRING, invoice_region_name STRING, "
        "invoice_country_name STRING, lines ARRAY<" + SALES_ORDER_LINE + ">"
    ),
    "products": (
        "id BIGINT, code STRING, variant_name STRING, template_name STRING, template_code STRING, "
        "category_name STRING, category_root_name STRING, brand_name STRING, product_type STRING, "
        "active BOOLEAN, sellable BOOLEAN, purchasable BOOLEAN, manufacturable BOOLEAN, "
        "consumable BOOLEAN, is_salable BOOLEAN, is_purchasable BOOLEAN, is_gift_card BOOLEAN, "
        "hs_code STRING, country_of_origin_code STRING, fulfil_strategy STRING, length DOUBLE, "
        "create_date TIMESTAMP, costs ARRAY<STRUCT<cost: DECIMAL(18,4)>>, "
        "list_prices ARRAY<STRUCT<list_price: DECIMAL(18,4)>>, "
        "attributes ARRAY<STRUCT<attribute_name: STRING, value: STRING>>, "
        "listings ARRAY<STRUCT<channel_name: STRING, sku: STRING, state: STRING, "
        "inventory_level_cutback_type: STRING, inventory_level_cutback_value: DECIMAL(18,4)>>"
    ),
    "shipments": (
        "id BIGINT, number STRING, reference STRING, state STRING, priority STRING, "
        "is_on_hold BOOLEAN, picking_status STRING, picker STRING, packer STRING, shipper STRING, "
        "shipping_batch_number STRING, create_date TIMESTAMP, assigned_time TIMESTAMP, "
        "picked_at TIMESTAMP, packed_at TIMESTAMP, shipped_at TIMESTAMP, delivered_at TIMESTAMP, "
        "planned_date DATE, shipped_date DATE, warehoused_date DATE, requested_delivery_date DATE, "
        "customer_id BIGINT, customer_name STRING, warehouse STRING, warehouse_id BIGINT, "
        "carrier STRING, carrier_service STRING, tracking_number STRING, tracking_url STRING, "
        "shipment_cost DECIMAL(18,4), packages_count BIGINT, override_weight_lbs DOUBLE, "
        "product_weight_lbs DOUBLE, box_weight_lbs DOUBLE, shipment_address_line1 STRING, "
        "shipment_address_city STRING, shipment_region_name STRING, shipment_country_name STRING, "
        "moves ARRAY<STRUCT<move_type: STRING, state: STRING, order_id: BIGINT, order_number: STRING, "
        "order_line_id: BIGINT, order_channel_id: BIGINT, order_channel_name: STRING, "
        "product_code: STRING, product_template_name: STRING, product_category: STRING, "
        "quantity: DECIMAL(18,4), unit_price: DECIMAL(18,4), from_location_name: STRING, "
        "to_location_name: STRING>>, packages ARRAY<STRUCT<box_weight_lbs: DOUBLE>>"
    ),
    "purchase_orders": (
        "id BIGINT, number STRING, reference STRING, state STRING, supplier_name STRING, "
        "purchase_date DATE, create_date TIMESTAMP, requested_shipping_date DATE, "
        "requested_delivery_date DATE, invoice_address_city STRING, invoice_region_name STRING, "
        "invoice_country_name STRING, shipment_country_code STRING, "
        "lines ARRAY<STRUCT<id: BIGINT, line_type: STRING, product_code: STRING, "
        "quantity: DECIMAL(18,4), unit_price: DECIMAL(18,4), amount: DECIMAL(18,4), "
        "requested_shipping_date: DATE, requested_delivery_date: DATE>>"
    ),
    "supplier_shipments": (
        "id BIGINT, number STRING, reference STRING, state STRING, supplier_name STRING, "
        "create_date TIMESTAMP, planned_date DATE, effective_date DATE, warehoused_date DATE, "
        "warehouse_id BIGINT, warehouse_code STRING, warehouse_name STRING, carrier STRING, "
        "carrier_service STRING, tracking_number STRING, "
        "moves ARRAY<STRUCT<state: STRING, order_id: BIGINT, order_number: STRING, "
        "order_line_id: BIGINT, product_code: STRING, quantity: DECIMAL(18,4), "
        "quantity_in_default_uom: DECIMAL(18,4), unit_price: DECIMAL(18,4), "
        "cost_price: DECIMAL(18,4), weight: DOUBLE, planned_date: DATE, effective_date: DATE, "
        "from_location_type: STRING, to_location_type: STRING, from_location_name: STRING, "
        "to_location_name: STRING>>"
    ),
    "manufacturing_orders": (
        "id BIGINT, number STRING, state STRING, create_date TIMESTAMP, effective_date DATE, "
        "warehouse_id BIGINT, warehouse_code STRING, warehouse_name STRING, "
        "moves ARRAY<STRUCT<product_code: STRING, quantity: DECIMAL(18,4), cost_price: DECIMAL(18,4), "
        "from_location_type: STRING, to_location_type: STRING>>"
    ),
    "internal_shipments": (
        "id BIGINT, number STRING, state STRING, effective_date DATE, to_warehouse_id BIGINT, "
        "to_warehouse_code STRING, lines ARRAY<STRUCT<product_code: STRING, quantity: DECIMAL(18,4)>>"
    ),
    "account_invoices": (
        "id BIGINT, invoice_id BIGINT, invoice_number STRING, invoice_type STRING, invoice_date DATE, "
        "create_date TIMESTAMP, state STRING, contact_name STRING, tax_amount DECIMAL(18,4), "
        "payment_term_name STRING, invoice_address_phone_number STRING, invoice_address_city STRING, "
        "invoice_region_name STRING, invoice_region_code STRING, invoice_country_name STRING, "
        "invoice_country_code STRING, "
        "lines ARRAY<STRUCT<id: BIGINT, type: STRING, product_code: STRING, quantity: DECIMAL(18,4), "
        "unit_price: DECIMAL(18,4), amount: DECIMAL(18,4), sale_line_id: BIGINT, "
        "purchase_line_id: BIGINT, sale_order_id: BIGINT, sale_order_date: DATE, "
        "sale_order_number: STRING, sale_order_reference: STRING, sale_order_channel_name: STRING>>"
    ),
    "journal_entries": (
        "number STRING, date DATE, state STRING, "
        "lines ARRAY<STRUCT<id: BIGINT, account_code: STRING, account_name: STRING, "
        "account_type_name: STRING, account_core_type: STRING, debit: DECIMAL(18,4), "
        "credit: DECIMAL(18,4), product_code: STRING, product_variant_name: STRING, "
        "invoice_line_id: BIGINT, cost_center_lines: ARRAY<STRUCT<cost_center_name: STRING>>>>"
    ),
    "inventory_current": (
        "product_id BIGINT, product_code STRING, warehouse STRING, warehouse_id BIGINT, "
        "warehouse_code STRING, quantity_on_hand DECIMAL(18,4), quantity_available DECIMAL(18,4), "
        "quantity_inbound DECIMAL(18,4), quantity_outbound DECIMAL(18,4)"
    ),
    "inventory_moves": (
        "id BIGINT, product_id BIGINT, product_code STRING, product_name STRING, state STRING, "
        "shipment_type STRING, quantity DECIMAL(18,4), quantity_in_default_uom DECIMAL(18,4), "
        "planned_date DATE, effective_date DATE, from_warehouse BIGINT, to_warehouse BIGINT, "
        "from_warehouse_name STRING, from_location_name STRING, to_location_name STRING, "
        "from_location_type STRING, to_location_type STRING, create_user_name STRING"
    ),
    "product_suppliers": "product_code STRING, supplier_name STRING, sequence BIGINT, moq DECIMAL(18,4)",
}

TABLES = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    """The declared schema of extract ``name`` as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])
