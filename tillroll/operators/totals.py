"""Deduplicate the totals table to one total, shipping charge and discount per order.

The table has no primary key, so an order can have duplicate total or shipping rows, and a direct
join would print the order twice. The first row of each kind is selected with an aggregate
instead, which reduces each order to one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillroll.functions.money import null_to_zero
from tillroll.functions.text import null_to_empty
from tillroll.settings import SHIPPING_CLASS, TOTAL_CLASS, Settings

# Sort key for an order's totals rows: ascending, nulls first.
DISPLAY_ORDER = ("sort_order", "class", "value", "title")


def has_class(*classes: str) -> Column:
    """Return whether a totals row's class exactly matches one of `classes`."""
    return col("class").isin(*classes)


def discount_rows(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return the discount rows that have an order ID, with their absolute value as `amount`."""
    discounts_df = totals.where(
        has_class(*settings.discount_classes) & col("orders_id").isNotNull()
    )
    return discounts_df.withColumn("amount", F.abs(null_to_zero("value")))


def header_aggregates() -> list[Column]:
    """Return aggregates for an order's `order_total`, `shipping_total` and `shipping_title`."""
    return [
        _first_value_for_classes("value", TOTAL_CLASS).alias("order_total"),
        _first_value_for_classes("value", SHIPPING_CLASS).alias("shipping_total"),
        _first_value_for_classes("title", SHIPPING_CLASS).alias("shipping_title"),
    ]


def discount_aggregates(settings: Settings) -> list[Column]:
    """Return aggregates for a receipt's single discount; `discount_class` is null if it has none."""
    classes = settings.discount_classes
    return [
        _first_value_for_classes("class", *classes).alias("discount_class"),
        null_to_empty(_first_value_for_classes("title", *classes)).alias(
            "discountname"
        ),
        F.abs(null_to_zero(_first_value_for_classes("value", *classes))).alias(
            "discount_amount"
        ),
    ]


def attach_totals(
    orders: DataFrame, totals: DataFrame, settings: Settings
) -> DataFrame:
    """Add each order's first total, shipping charge and discount in a single pass over `totals`."""
    order_totals_df = (
        totals.where(has_class(TOTAL_CLASS, SHIPPING_CLASS, *settings.discount_classes))
        .groupBy("orders_id")
        .agg(*header_aggregates(), *discount_aggregates(settings))
    )
    return orders.join(order_totals_df, "orders_id", "left")


def attach_charge(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each order's unrounded total as `charge`, which is null if the total is missing."""
    charges_df = (
        totals.where(has_class(TOTAL_CLASS))
        .groupBy("orders_id")
        .agg(_first_value_for_classes("value", TOTAL_CLASS).alias("charge"))
    )
    return orders.join(charges_df, "orders_id", "left")


def _first_value_for_classes(column: str, *classes: str) -> Column:
    # Compare only columns that can affect the result, so `title` is pruned unless requested.
    prunable = {"class": len(classes) == 1, "title": True}
    sort_columns = [
        name for name in DISPLAY_ORDER if name == column or not prunable.get(name)
    ]
    return F.min(when(has_class(*classes), struct(*sort_columns)))[column]
