"""Order lifecycle reports derived from the status log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from tillroll.functions.columns import explode_rows
from tillroll.functions.money import null_to_zero
from tillroll.functions.times import seconds_between
from tillroll.operators.groups import Groups
from tillroll.operators.history import first_status_time, log_entries, timelines
from tillroll.operators.selection import requires_receipt
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source
from tillroll.sources.store import Replace, Store
from tillroll.sources.workspace import materialize

STATUS_INTERVALS = "status_intervals"


def status_intervals(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Write and return the status log as SCD Type 2 intervals for point-in-time lookups."""
    status = col("status")
    # Only an order's latest entry has a null `next_at`, and its interval is open-ended.
    valid_to = when(count("next_at") == count("*"), F.max("next_at"))
    intervals = (
        timelines(Shop.open(spark, source).history)
        .with_previous("previous_status", status)
        .with_next("next_at", col("at"))
        .with_running_count("seq", ~status.eqNullSafe(col("previous_status")))
        .summarize(
            ["seq", status.alias("orders_status")],
            F.min("at").alias("valid_from"),
            valid_to.alias("valid_to"),
            count("*").alias("n_entries"),
        )
    )
    batch = Store(spark, state_dir).begin(STATUS_INTERVALS)
    return (
        batch.write({STATUS_INTERVALS: Replace(intervals)})
        .publish()
        .read(STATUS_INTERVALS)
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute counts and wait times per status transition. Duplicate log rows count once."""
    entry = struct("at", "status")
    previous = col("previous")
    wait_seconds = seconds_between(previous["at"], col("at"))
    return (
        timelines(Shop.open(spark, source).history)
        .with_previous("previous", entry)
        .where(previous != entry)
        .summarize(
            [previous["status"].alias("from_status"), col("status").alias("to_status")],
            count("*").alias("moves"),
            F.sum(wait_seconds).alias("waited"),
            F.max(wait_seconds).alias("longest"),
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("moves").alias("n_moves"),
            count("*").alias("n_orders"),
            (F.sum(col("waited").cast("double")) / F.sum("moves")).alias(
                "mean_seconds"
            ),
            F.max("longest").alias("max_seconds"),
        )
    )


def daily_backlog(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count orders in the ready and sent statuses at the end of each day.

    Uses a running sum of daily deltas (+1 on entering a status, -1 on leaving it) instead of
    exploding orders over the days they wait, so window partitions have at most one row per day.
    """
    entries = log_entries(Shop.open(spark, source).history)
    order_window = Window.partitionBy("orders_id").orderBy("day")
    status_deltas = explode_rows(("status", lit(1)), ("status_before", lit(-1)))
    daily_deltas = materialize(
        entries.groupBy("orders_id", to_date("at").alias("day"))
        .agg(F.max(struct("at", "status"))["status"].alias("status"))
        .withColumn("status_before", lag("status").over(order_window))
        .select("day", status_deltas.alias("status", "change"))
        .where(col("status").isNotNull())
        .groupBy("status", "day")
        .agg(F.sum("change").alias("change"))
    )
    last_day = daily_deltas.select(F.max("day")).scalar()
    status_window = Window.partitionBy("status").orderBy("day")
    running_counts = daily_deltas.withColumns(
        {
            "n_orders": F.sum("change").over(status_window),
            "until": date_sub(lead("day").over(status_window), 1),
        }
    ).withColumn("until", coalesce("until", last_day))

    def get_order_count(status: int) -> Column:
        return null_to_zero(F.max(when(col("status") == status, col("n_orders"))))

    return (
        running_counts.withColumn("backlog_day", explode(sequence("day", "until")))
        .groupBy("backlog_day")
        .agg(
            get_order_count(settings.ready_status).alias("n_ready"),
            get_order_count(settings.sent_status).alias("n_sent"),
        )
    )


def print_funnel(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Count receipt orders reaching ready, sent and printed, and those retried, by order week."""
    shop = Shop.open(spark, source)
    ready = settings.ready_status
    sent = settings.sent_status
    printed = settings.printed_status
    status = col("status")
    logged_at = col("at")
    sent_at = col("sent_at")
    funnel_stages = (
        Groups.of(
            log_entries(shop.history).where(status.isin(ready, sent, printed)),
            "orders_id",
        )
        .with_aggregate("ready_at", first_status_time(ready))
        .with_aggregate("sent_at", first_status_time(sent, since="ready_at"))
        .summarize(
            ["ready_at", "sent_at"],
            bool_or((status == printed) & (logged_at >= sent_at)).alias("printed"),
            bool_or((status == ready) & (logged_at > sent_at)).alias("retried"),
        )
    )
    week_start = trunc(to_date("date_purchased"), "week")
    return (
        shop.orders.where(requires_receipt() & col("date_purchased").isNotNull())
        .select("orders_id", week_start.alias("week_start"))
        .join(funnel_stages, "orders_id", "left")
        .groupBy("week_start")
        .agg(
            count("*").alias("n_orders"),
            count("ready_at").alias("n_ready"),
            count("sent_at").alias("n_sent"),
            count_if("printed").alias("n_printed"),
            count_if("retried").alias("n_retried"),
        )
    )
