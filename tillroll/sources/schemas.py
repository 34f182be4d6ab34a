"""Schemas for the shop's tables and related feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

ORDERS = "shop_orders"
PRODUCTS = "shop_products"
TOTALS = "shop_totals"
HISTORY = "shop_history"
REGISTER = "shop_receipts"
PAYLOADS = "printer_payloads"
RESULTS = "printer_results"
CHANGES = "order_changes"
REQUESTS = "preview_requests"
CLOSINGS = "printer_closings"

SHOP_TABLES = (ORDERS, PRODUCTS, TOTALS, HISTORY, REGISTER)
# The tables used to price an order.
CONTENT_TABLES = (PRODUCTS, TOTALS)

COLUMNS: dict[str, dict[str, str]] = {
    ORDERS: {
        "orders_id": "bigint",
        "orders_status": "int",
        "invoice_dokument": "int",
        "customers_nip": "string",
        "payment_method": "string",
        "customers_id": "bigint",
        "date_purchased": "timestamp_ntz",
        "customers_note": "string",
    },
    PRODUCTS: {
        "orders_products_id": "bigint",
        "orders_id": "bigint",
        "products_name": "string",
        "products_price": "decimal(15,4)",
        "products_quantity": "decimal(15,4)",
        "products_tax": "decimal(7,4)",
        "final_price": "decimal(15,4)",
        "products_id": "bigint",
    },
    TOTALS: {
        "orders_id": "bigint",
        "class": "string",
        "title": "string",
        "value": "decimal(15,4)",
        "sort_order": "int",
    },
    HISTORY: {
        "orders_id": "bigint",
        "orders_status_id": "int",
        "date_added": "timestamp_ntz",
        "customer_notified": "int",
        "comments": "string",
    },
    REGISTER: {
        "orders_id": "bigint",
        "receipts_language_id": "int",
        "receipts_nr": "string",
        "receipts_date_sell": "timestamp_ntz",
        "receipts_date_generated": "timestamp_ntz",
        "receipts_date_modified": "timestamp_ntz",
        "receipts_payment_type": "string",
        "receipts_comments": "string",
    },
    PAYLOADS: {
        "payload_id": "bigint",
        "body": "string",
        "received_at": "timestamp_ntz",
    },
    RESULTS: {
        "payload_id": "bigint",
        "pos": "int",
        "orders_id": "bigint",
        "status": "int",
        "nodoc": "string",
        "date": "string",
        "errorcode": "int",
        "errorstr": "string",
        "received_at": "timestamp_ntz",
    },
    CHANGES: {
        "change_id": "bigint",
        "orders_id": "bigint",
        "orders_status": "int",
        "invoice_dokument": "int",
        "customers_nip": "string",
        "payment_method": "string",
        "changed_at": "timestamp_ntz",
    },
    REQUESTS: {"request_id": "bigint", "order_id": "string"},
    CLOSINGS: {
        "closing_id": "bigint",
        "series": "string",
        "closed_at": "timestamp_ntz",
        "first_counter": "bigint",
        "last_counter": "bigint",
        "n_receipts": "bigint",
        "gross": "decimal(15,4)",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in COLUMNS[table].items())


def validate_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate column names and types, and drop undeclared columns except in the orders table.

    Imposing the schema on the reader instead would turn a missing column into nulls, and
    missing amounts count as zero on a receipt.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in COLUMNS[table].items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if table == ORDERS else df.select(*COLUMNS[table])
