"""Receipt queries and exports, from line items to full documents. Orders are never modified."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tillroll.functions.money import AMOUNT_SUM_TYPE
from tillroll.operators import history, items, pricing, totals
from tillroll.operators.receipts import Receipts
from tillroll.operators.selection import OrderFilter, eligible_orders
from tillroll.settings import (
    DETERMINISTIC_SETTINGS,
    SHIPPING_CLASS,
    TOTAL_CLASS,
    Settings,
)
from tillroll.sources.exports import read_receipt_files, write_receipt_files
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import new_output_folder

WITH_REPRINTS = replace(DETERMINISTIC_SETTINGS, allow_reprint=True)
WITH_EXEMPT_SHIPPING = replace(WITH_REPRINTS, shipping_vat="zw")


def gross_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the gross unit price and total of every order line, exact to the cent."""
    lines = pricing.gross_lines(Shop.open(spark, source).products)
    return lines.select("orders_products_id", "orders_id", "price", "item_total")


def order_header_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's effective total and shipping charge, with the row count for each."""
    shop = Shop.open(spark, source)
    header_totals = (
        shop.totals.where(totals.has_class(TOTAL_CLASS, SHIPPING_CLASS))
        .groupBy("orders_id")
        .agg(
            *totals.header_aggregates(),
            count_if(totals.has_class(TOTAL_CLASS)).alias("n_total_rows"),
            count_if(totals.has_class(SHIPPING_CLASS)).alias("n_shipping_rows"),
        )
    )
    joined = shop.orders.select("orders_id").join(header_totals, "orders_id", "left")
    return joined.fillna(0, ["n_total_rows", "n_shipping_rows"])


def first_discount(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the single discount shown on each receipt, and the count and sum of those ignored."""
    return (
        totals.discount_rows(Shop.open(spark, source).totals, settings)
        .groupBy("orders_id")
        .agg(
            *totals.discount_aggregates(settings),
            (count("*") - 1).alias("n_ignored"),
            F.sum("amount").alias("granted"),
        )
        .withColumn(
            "ignored_amount", expr("granted - discount_amount").cast(AMOUNT_SUM_TYPE)
        )
        .drop("granted")
    )


def reconcile_totals(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Reconcile each order's computed sum with the amount charged to derive its receipt total."""
    shop = Shop.open(spark, source)
    return pricing.price_orders(shop.orders.select("orders_id"), shop, settings).select(
        "orders_id",
        "n_lines",
        "line_sum",
        "items_total",
        "diff",
        "discounted",
        "adjustment",
        "total",
        "tender",
    )


def reprint_steps(
    spark: SparkSession, source: Source, settings: Settings = WITH_REPRINTS
) -> DataFrame:
    """Count each pending order's previous print attempts. Reprints without this are rejected."""
    shop = Shop.open(spark, source)
    pending = eligible_orders(shop.orders, settings).select("orders_id")
    return history.reprint_steps(
        pending, OrderFilter.of(pending).narrow(shop), settings
    )


def receipt_headers(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the receipt headers that the next dispatch would send."""
    return Receipts.pending(Shop.open(spark, source), settings).headers()


def receipt_lines(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return all pending receipt items in print order, with rounding adjustments and shipping."""
    return Receipts.pending(Shop.open(spark, source), settings).settled().lines()


def printable_lines(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return all pending receipt items formatted as text for the printer."""
    return items.printable_lines(
        receipt_lines(spark, source, settings), settings
    ).select(
        "orders_id",
        "line_no",
        "name",
        "truncated",
        "price",
        "quantity",
        "vatrate",
        "total",
    )


def receipt_documents(
    spark: SparkSession, source: Source, settings: Settings = WITH_EXEMPT_SHIPPING
) -> DataFrame:
    """Return one nested record per pending receipt, by default with reprints and exempt shipping."""
    return Receipts.pending(Shop.open(spark, source), settings).settled().nested()


def export_receipts_xml(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    export_dir: str | None = None,
    receipts_per_file: int = 100_000,
) -> DataFrame:
    """Write all pending receipts to a new directory as printer XML and read them back.

    The files support receipts of any size, but each returned row is subject to Spark's size limit
    for a single value.
    """
    receipts = Receipts.pending(Shop.open(spark, source), settings).settled()
    export_dir = export_dir or new_output_folder(spark, "receipts-xml")
    write_receipt_files(
        receipts.xml(), export_dir, receipts.batch.cuts(receipts_per_file)
    )
    return read_receipt_files(spark, export_dir)
