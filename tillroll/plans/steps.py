"""Intermediate tables of the print pipeline over the whole shop, for tracing how values arise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators import (
    items,
    pricing,
    register,
    requests,
    results,
    selection,
    totals,
)
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source


def eligible_orders(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the orders that are ready to print and require a receipt rather than an invoice."""
    return selection.eligible_orders(Shop.open(spark, source).orders, settings)


def discount_rows(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the totals rows classified as discounts, with their absolute amounts."""
    return totals.discount_rows(Shop.open(spark, source).totals, settings)


def line_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count, gross sum and line to adjust for rounding, per order ID."""
    return pricing.line_sums(
        Shop.open(spark, source).products.where("orders_id IS NOT NULL")
    )


def order_amounts(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the amounts used to reconcile each order's receipt total."""
    shop = Shop.open(spark, source)
    return pricing.order_amounts(
        shop.orders.select("orders_id"), shop, settings
    ).select(
        "orders_id",
        "order_total",
        "shipping_total",
        "discount_amount",
        "n_lines",
        "line_sum",
        "items_total",
    )


def tender_split(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return each order's payment amount, allocated to card or cash."""
    shop = Shop.open(spark, source)
    priced = pricing.price_orders(
        shop.orders.select("orders_id", "payment_method"), shop, settings
    )
    payments = pricing.tender_split(priced, settings)
    return payments.select("orders_id", "payment_method", "card", "cash")


def adjust_last_line(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the lines that receive a rounding adjustment, with their totals before and after."""
    shop = Shop.open(spark, source)
    priced = pricing.price_orders(shop.orders.select("orders_id"), shop, settings)
    adjustments = priced.where("adjustment <> 0").select("last_line_id", "adjustment")
    lines = items.product_lines(shop.products).withColumn(
        "computed_total", col("total")
    )
    last_lines = lines.join(
        adjustments, col("orders_products_id") == col("last_line_id")
    )
    return items.adjust_last_line(last_lines).select(
        "orders_id", "orders_products_id", "computed_total", "adjustment", "total"
    )


def shipping_lines(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the shipping line item for each order with a shipping charge."""
    shop = Shop.open(spark, source)
    priced = pricing.price_orders(shop.orders.select("orders_id"), shop, settings)
    return items.shipping_lines(priced, settings).drop("is_shipping")


def classify_results(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the split results that end a print attempt, each mapped to a status and comment."""
    classified = results.classify_results(Shop.open(spark, source).results, settings)
    return classified.select(
        *results.ARRIVAL_KEY, "orders_id", "errorcode", "new_status", "comment"
    )


def latest_result(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the split result that sets each order ID's final status, including unknown IDs."""
    return results.status_outcomes(Shop.open(spark, source).results, settings)


def printed_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the split result used for each known order's register entry."""
    shop = Shop.open(spark, source)
    return register.printed_receipts(shop.results, shop.orders)


def resolve_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order ID parsed from each preview request and whether that order exists."""
    shop = Shop.open(spark, source)
    return requests.resolve_requests(shop.requests, shop.orders.select("orders_id"))
