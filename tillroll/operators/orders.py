"""Updates to the orders table. Columns outside the declared schema always pass through."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillroll.functions.columns import column_named
from tillroll.operators.selection import is_eligible
from tillroll.settings import Settings

# Order columns included in the change feed.
FEED_FIELDS = ("orders_status", "invoice_dokument", "customers_nip", "payment_method")


def mark_dispatched(orders: DataFrame, settings: Settings) -> DataFrame:
    """Set the status to sent for every order eligible for printing."""
    status = when(is_eligible(settings), settings.sent_status).otherwise(
        col("orders_status")
    )
    return orders.withColumn("orders_status", status)


def apply_result_status(
    orders: DataFrame, outcomes: DataFrame, how: str = "left"
) -> DataFrame:
    """Update orders to their `new_status`. With how='inner', return only matched orders."""
    statuses = outcomes.select("orders_id", col("new_status").alias("_status"))
    return (
        orders.join(statuses, "orders_id", how)
        .withColumn("orders_status", coalesce("_status", "orders_status"))
        .to(orders.schema)
    )


def merge_order_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each order's `last` change and return the `order` struct, `change_id` and `action`.

    A change overwrites all feed fields, even with nulls. The status instead comes from the update's
    `new_status`, and an existing order keeps its status if `set_at` is null. Orders found only in
    the feed are inserted with nulls in the other columns.
    """
    update = col("_move")
    is_new = col("_known").isNull()
    sets_status = update["set_at"].isNotNull() | is_new
    new_values = {name: update["last"][name] for name in FEED_FIELDS} | {
        "orders_status": when(sets_status, update["new_status"]).otherwise(
            col("orders_status")
        )
    }
    is_unchanged = reduce(
        and_, (value.eqNullSafe(col(name)) for name, value in new_values.items())
    )
    action = when(is_new, "inserted").when(update.isNull() | is_unchanged, "unchanged")
    merged_columns = (
        (
            when(update.isNotNull(), new_values[name]).otherwise(col(name)).alias(name)
            if name in FEED_FIELDS
            else column_named(name)
        )
        for name in orders.columns
    )
    updates = updates.select(
        "orders_id", struct("last", "set_at", "new_status").alias("_move")
    )
    return (
        orders.withColumn("_known", lit(True))
        .join(updates, "orders_id", "full")
        .select(
            struct(*merged_columns).alias("order"),
            "_move.last.change_id",
            action.otherwise("updated").alias("action"),
        )
    )
