"""Build status log entries and query order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillroll.functions.times import timestamp_literal
from tillroll.operators.groups import Groups
from tillroll.settings import Settings
from tillroll.sources.shop import Shop


def status_history(
    orders: DataFrame, status: int, comment: str, settings: Settings
) -> DataFrame:
    """Build one log entry per input row with the given status and comment."""
    return orders.select(*_log_columns(lit(status), lit(comment), settings))


def dispatch_history(dispatched: DataFrame, settings: Settings) -> DataFrame:
    """Build log entries for dispatched orders."""
    return status_history(
        dispatched, settings.sent_status, settings.sent_comment, settings
    )


def result_history(
    classified: DataFrame, settings: Settings, *passthrough_columns: str
) -> DataFrame:
    """Build a log entry for each classified result, including duplicates and unknown orders."""
    return classified.select(
        *passthrough_columns, *_log_columns(col("new_status"), col("comment"), settings)
    )


def sent_entries(history: DataFrame, settings: Settings) -> DataFrame:
    """Return log entries with the sent status. Both dispatches and printer errors write one."""
    return history.where(col("orders_status_id") == settings.sent_status)


def with_entry_count(orders: DataFrame, history: DataFrame, name: str) -> DataFrame:
    """Add each order's log entry count, defaulting to 0."""
    counts = history.groupBy("orders_id").agg(count("*").alias(name))
    return orders.join(counts, "orders_id", "left").fillna(0, [name])


def reprint_steps(orders: DataFrame, shop: Shop, settings: Settings) -> DataFrame:
    """Add `step`, the order's sent entry count, or 0 without a log scan if reprints are off."""
    if not settings.allow_reprint:
        return orders.withColumn("step", lit(0).cast("long"))
    return with_entry_count(orders, sent_entries(shop.history, settings), "step")


def log_entries(history: DataFrame) -> DataFrame:
    """Return log entries as (`orders_id`, `status`, `at`), dropping rows where any is null."""
    entries = history.select(
        "orders_id",
        col("orders_status_id").alias("status"),
        col("date_added").alias("at"),
    )
    return entries.where(
        "orders_id IS NOT NULL AND status IS NOT NULL AND at IS NOT NULL"
    )


def timelines(history: DataFrame) -> Groups:
    """Group log entries by order and sort by timestamp, breaking ties by ascending status."""
    return Groups.of(log_entries(history), "orders_id").ordered_by("at", "status")


def first_status_time(status: int, since: str | None = None) -> Column:
    """Aggregate to the earliest timestamp of a status, at or after the `since` column if given."""
    is_match = col("status") == status
    if since:
        is_match &= col("at") >= col(since)
    return F.min(when(is_match, col("at")))


def first_prints(entries: DataFrame, settings: Settings) -> DataFrame:
    """Return each sent order's first sent time and its first printed time at or after that."""
    sent = settings.sent_status
    printed = settings.printed_status
    return (
        Groups.of(entries.where(col("status").isin(sent, printed)), "orders_id")
        .with_aggregate("sent_at", first_status_time(sent))
        .where(col("sent_at").isNotNull())
        .summarize(
            ["sent_at"], first_status_time(printed, since="sent_at").alias("printed_at")
        )
    )


def _log_columns(status: Column, comment: Column, settings: Settings) -> list[Column]:
    return [
        col("orders_id"),
        status.alias("orders_status_id"),
        timestamp_literal(settings.now()).alias("date_added"),
        lit(0).alias("customer_notified"),
        comment.alias("comments"),
    ]
