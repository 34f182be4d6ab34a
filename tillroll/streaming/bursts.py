"""Sessionize printer errors into bursts by error code, using `pause` as the inactivity gap.

Spark's session windows would send all errors with the same code to one task, and they cannot count
distinct orders on a stream. Instead, time is bucketed into slots the length of the gap. Errors with
the same code and slot always belong to one burst, so they are pre-aggregated per slot, and only
slots and stored bursts are merged. Their count grows with elapsed time rather than error volume.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from tillroll.functions.times import (
    interval_literal,
    periods_between,
    timestamp_literal,
)
from tillroll.operators.groups import lookup
from tillroll.operators.results import is_error
from tillroll.sources.schemas import RESULTS
from tillroll.sources.shop import stream_shop_table
from tillroll.sources.store import Append, Change, Replace, Store, Version
from tillroll.sources.workspace import materialize
from tillroll.streaming.publishing import Feed

ERROR_BURSTS = "error_bursts"
# Order IDs per error code and slot, used to recount distinct orders when a burst grows.
ERROR_ORDERS = "error_orders"

_BURST_KEY = ["errorcode", "started_at"]


def error_bursts_feed(results_df: DataFrame, pause_minutes: int = 30) -> Feed:
    """Build a feed that maintains bursts from parsed results. A late error may merge two bursts."""
    errors = results_df.where(is_error()).select(
        "errorcode", "orders_id", "received_at"
    )
    return Feed(
        ERROR_BURSTS, errors, partial(_compute_burst_changes, pause=pause_minutes * 60)
    )


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update and return the bursts: errors with the same code at most 30 minutes apart."""
    feed = error_bursts_feed(stream_shop_table(spark, data_dir, RESULTS))
    return feed.run(Store(spark, state_dir), every).read(ERROR_BURSTS)


def _compute_burst_changes(
    state: Version, errors: DataFrame, pause: int
) -> dict[str, Change]:
    batch_df = materialize(
        errors.groupBy(
            "errorcode", _time_bucket("received_at", pause).alias("slot"), "orders_id"
        ).agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("n_errors"),
        ),
        state.spark,
    )
    null_n_orders = lit(None).cast("long").alias("n_orders")
    new_spans_df = (
        batch_df.groupBy("errorcode", "slot")
        .agg(*_span_aggregations(), null_n_orders)
        .drop("slot")
    )
    bursts_df = materialize(
        _merge_spans(state.extended(ERROR_BURSTS, new_spans_df), pause)
    )

    new_orders_df = batch_df.select("errorcode", "slot", "orders_id")
    changed_df = bursts_df.where(col("n_orders").isNull())
    order_counts_df = _count_distinct_orders(
        changed_df, state.extended(ERROR_ORDERS, new_orders_df), pause
    )
    updated_bursts_df = (
        bursts_df.join(order_counts_df, _BURST_KEY, "left")
        .withColumn("n_orders", coalesce("n_orders", "recount"))
        .drop("recount")
    )
    return {
        ERROR_ORDERS: Append(new_orders_df),
        ERROR_BURSTS: Replace(updated_bursts_df),
    }


def _merge_spans(spans_df: DataFrame, pause: int) -> DataFrame:
    """Merge spans at most `pause` seconds apart. New or changed bursts get a null `n_orders`."""
    window = Window.partitionBy("errorcode").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("started_at") - prev_max_end > interval_literal(pause)
    return (
        spans_df.withColumn("opens", is_new_burst)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy("errorcode", "burst")
        .agg(
            *_span_aggregations(),
            when(count("*") == 1, F.max("n_orders")).alias("n_orders"),
        )
        .drop("burst")
    )


def _count_distinct_orders(
    bursts_df: DataFrame, error_orders_df: DataFrame, pause: int
) -> DataFrame:
    """Count distinct orders per burst. An outage can heavily skew orders toward one slot."""
    first_slot = _time_bucket("started_at", pause)
    last_slot = _time_bucket("ended_at", pause)
    join_key = concat_ws("/", "errorcode", "slot").alias("cell")
    burst_slots_df = bursts_df.withColumn(
        "slot", explode(sequence(first_slot, last_slot))
    )
    recent_df = error_orders_df.where(
        col("slot") >= bursts_df.select(F.min(first_slot)).scalar()
    )
    return (
        lookup(
            recent_df.select(join_key, "orders_id"),
            burst_slots_df.select(join_key, *_BURST_KEY),
            "cell",
        )
        .groupBy(*_BURST_KEY)
        .agg(count_distinct("orders_id").alias("recount"))
    )


def _span_aggregations() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_errors").alias("n_errors"),
    ]


def _time_bucket(timestamp_col: str, pause: int) -> Column:
    return periods_between(
        timestamp_literal(datetime(1970, 1, 1)), col(timestamp_col), pause
    )
