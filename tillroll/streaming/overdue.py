"""Raise alerts for orders that have no print confirmation by their deadline.

Deadlines are checked against the high watermark, the latest timestamp in the history log. Each
micro-batch evaluates the orders that have new entries and those whose deadline expires as the high
watermark advances. A late-arriving row can invalidate an alert, which sets `standing` to false.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillroll.functions.times import interval_literal
from tillroll.operators.history import first_prints, log_entries
from tillroll.operators.selection import OrderFilter
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import HISTORY
from tillroll.sources.shop import stream_shop_table
from tillroll.sources.store import Append, Change, Replace, Store, Upsert, Version
from tillroll.sources.workspace import materialize
from tillroll.streaming.publishing import Feed

OVERDUE_ALERTS = "overdue_alerts"
# State tables: the sent and printed entries seen so far, which determine the pending deadlines,
# and the log's high watermark.
PRINT_ENTRIES = "print_entries"
LOG_HIGH_WATERMARK = "log_clock"


def overdue_prints_feed(
    history: DataFrame, settings: Settings, timeout_minutes: int = 60
) -> Feed:
    """Build a feed that alerts on orders not printed within the timeout after their first dispatch."""
    compute_changes = partial(
        _compute_alert_changes, settings=settings, allowed=timeout_minutes * 60
    )
    return Feed(OVERDUE_ALERTS, log_entries(history), compute_changes)


def stream_overdue_prints(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return one alert per order not printed within an hour of its first dispatch."""
    feed = overdue_prints_feed(stream_shop_table(spark, data_dir, HISTORY), settings)
    alerts = feed.run(Store(spark, state_dir), every).read(OVERDUE_ALERTS)
    return alerts.where("standing").drop("standing")


def _compute_alert_changes(
    state: Version, rows: DataFrame, settings: Settings, allowed: int
) -> dict[str, Change]:
    batch_entries = materialize(_deduplicate_log_entries(rows, settings), state.spark)
    new_entries = batch_entries.where(col("orders_id").isNotNull()).drop("now")
    high_watermark = state.extended(
        LOG_HIGH_WATERMARK, batch_entries.select("now")
    ).agg(F.max("now").alias("now"))
    deadline = col("sent_at") + interval_literal(allowed)
    is_on_time = (col("printed_at") <= deadline).eqNullSafe(True)
    is_overdue = (deadline < high_watermark.scalar()) & ~is_on_time

    if PRINT_ENTRIES in state:
        stored_entries = state.read(PRINT_ENTRIES)
        bounds = (
            watermark.select(col("now") - interval_literal(allowed)).scalar()
            for watermark in (state.read(LOG_HIGH_WATERMARK), high_watermark)
        )
        newly_expired = (col("status") == settings.sent_status) & col("at").between(
            *bounds
        )
        affected_ids = (
            new_entries.unionByName(stored_entries.where(newly_expired))
            .select("orders_id")
            .distinct()
        )
        batch = OrderFilter.of(materialize(affected_ids))
        previous_alerts = batch.restrict_to_batch(state.read(OVERDUE_ALERTS)).select(
            "orders_id", "standing"
        )
        alerts = (
            first_prints(
                new_entries.unionByName(batch.restrict_to_batch(stored_entries)),
                settings,
            )
            .withColumn("standing", is_overdue)
            .join(previous_alerts.toDF("orders_id", "stood"), "orders_id", "left")
            .where("standing OR stood")
            .drop("stood")
        )
    else:
        alerts = (
            first_prints(new_entries, settings)
            .withColumn("standing", is_overdue)
            .where("standing")
        )
    return {
        PRINT_ENTRIES: Append(new_entries),
        LOG_HIGH_WATERMARK: Replace(high_watermark),
        OVERDUE_ALERTS: Upsert(alerts),
    }


def _deduplicate_log_entries(entries: DataFrame, settings: Settings) -> DataFrame:
    """Keep each order's earliest sent entry and distinct printed ones. Others only advance `now`."""
    status, event_time = col("status"), col("at")
    order_id = when(
        status.isin(settings.sent_status, settings.printed_status), col("orders_id")
    )
    print_time = when(status == settings.printed_status, event_time)
    return (
        entries.groupBy(
            order_id.alias("orders_id"), status, print_time.alias("print_time")
        )
        .agg(F.min(event_time).alias("at"), F.max(event_time).alias("now"))
        .drop("print_time")
    )
