"""Read-only dry runs for debugging. They work on any order, regardless of eligibility."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.functions.columns import explode_rows, columns_as_text
from tillroll.operators import documents
from tillroll.operators.groups import Groups
from tillroll.operators.pricing import HEADER_COLUMNS
from tillroll.operators.receipts import ORDER_FIELDS, Receipts
from tillroll.operators.requests import requested_orders, resolve_requests
from tillroll.operators.selection import OrderFilter
from tillroll.operators.totals import DISPLAY_ORDER
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import materialize


def preview(shop: Shop, requests: DataFrame, settings: Settings) -> DataFrame:
    """Return the receipt header for each request's order, or the reason there is none."""
    orders = materialize(requested_orders(requests, shop.orders.select(*ORDER_FIELDS)))
    receipts = _first_attempt_receipts(orders, shop, settings)
    headers = receipts.headers("orders_status", "n_items")
    previews = headers.select("orders_status", *HEADER_COLUMNS, "n_items").drop(
        "discounttype"
    )
    return resolve_requests(requests, previews)


def preview_receipts(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the receipt header for each preview request in the source."""
    shop = Shop.open(spark, source)
    return preview(shop, shop.requests, settings)


def export_preview_xml(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return each requested order's receipt XML along with the raw rows it was computed from."""
    shop = Shop.open(spark, source)
    orders = materialize(requested_orders(shop.requests, shop.orders))
    receipts = _first_attempt_receipts(orders, shop, settings)
    debug_xml = documents.debug_xml(orders, _numbered_totals(orders, receipts.tables))
    return receipts.xml("orders_status").whole().join(debug_xml, "orders_id")


def totals_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return all totals rows of the requested orders, numbered in display order."""
    shop = Shop.open(spark, source)
    orders = materialize(
        requested_orders(shop.requests, shop.orders.select("orders_id"))
    )
    return _numbered_totals(orders, OrderFilter.of(orders).narrow(shop)).rows()


def order_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the requested orders into name/value strings, including undeclared columns."""
    shop = Shop.open(spark, source)
    orders = requested_orders(shop.requests, shop.orders)
    pairs = [(lit(name), text) for name, text in columns_as_text(orders).items()]
    return orders.select("orders_id", explode_rows(*pairs).alias("name", "value"))


def _first_attempt_receipts(
    orders: DataFrame, shop: Shop, settings: Settings
) -> Receipts:
    return Receipts.of(orders, shop, replace(settings, allow_reprint=False)).settled()


def _numbered_totals(orders: DataFrame, shop: Shop) -> Groups:
    output_columns = "orders_id", col("pos").cast("int"), "class", "title", "value"
    return (
        Groups.of(shop.totals, "orders_id")
        .lookup(orders.select("orders_id"), "left_semi")
        .ordered_by(*DISPLAY_ORDER)
        .numbered("pos")
        .transform(lambda df: df.select(*output_columns))
    )
