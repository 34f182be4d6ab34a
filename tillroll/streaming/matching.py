"""Match each print confirmation to its dispatch with an as-of join.

A stream-stream join would pair every confirmation of an order with every dispatch in the lookback
window, which is quadratic for an order stuck in a retry loop, and without a watermark it could
never emit unmatched rows. Instead, both streams are unioned into one timeline per order, and each
confirmation is matched to the latest preceding dispatch. A late-arriving dispatch corrects the
stored matches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillroll.functions.times import (
    interval_literal,
    seconds_between,
    timestamp_literal,
)
from tillroll.operators.groups import Groups
from tillroll.operators.history import sent_entries
from tillroll.operators.results import ARRIVAL_KEY, is_success
from tillroll.operators.selection import OrderFilter
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import HISTORY, RESULTS
from tillroll.sources.shop import stream_shop_table
from tillroll.sources.store import Append, Change, Store, Upsert, Version
from tillroll.sources.workspace import materialize
from tillroll.streaming.publishing import Feed

RESULT_MATCHES = "result_matches"
DISPATCH_TIMES = "dispatch_times"


def result_matching_feed(
    results: DataFrame, history: DataFrame, settings: Settings, lookback_hours: int = 24
) -> Feed:
    """Build a feed that matches parsed results to history rows, regardless of arrival order."""
    confirmations = results.where(is_success()).select(
        *ARRIVAL_KEY, "orders_id", col("received_at").alias("at")
    )
    dispatches = (
        sent_entries(history, settings)
        .select(
            "orders_id",
            col("date_added").alias("at"),
            col("date_added").alias("sent_at"),
        )
        .dropna()
    )
    events = confirmations.unionByName(dispatches, allowMissingColumns=True)
    return Feed(
        RESULT_MATCHES,
        events,
        partial(_compute_match_changes, reach=lookback_hours * 3600),
    )


def stream_result_matching(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return each confirmation's latest dispatch in the prior 24 hours, or null."""
    results = stream_shop_table(spark, data_dir, RESULTS)
    history = stream_shop_table(spark, data_dir, HISTORY)
    state = result_matching_feed(results, history, settings).run(
        Store(spark, state_dir), every
    )
    delay = seconds_between(col("sent_at"), col("at")).alias("delay_seconds")
    return state.read(RESULT_MATCHES).select(
        *ARRIVAL_KEY, "orders_id", "sent_at", delay
    )


def _compute_match_changes(
    state: Version, events: DataFrame, reach: int
) -> dict[str, Change]:
    new_events = materialize(events, state.spark)
    is_confirmation = col("payload_id").isNotNull()
    timeline = _add_stored_events_in_range(
        state, new_events.withColumn("is_new", lit(True)), reach
    )
    latest_dispatch = col("latest_dispatch")
    matched_sent_at = when(
        col("at") - latest_dispatch <= interval_literal(reach), latest_dispatch
    )
    updated_matches = (
        Groups.of(timeline, "orders_id")
        .ordered_by("at")
        .with_running_max("latest_dispatch", col("sent_at"))
        .rows()
        .where(
            is_confirmation
            & (col("is_new") | ~matched_sent_at.eqNullSafe(col("sent_at")))
        )
        .withColumn("sent_at", matched_sent_at)
        .select(*new_events.columns)
    )
    null_key_events = new_events.where(col("orders_id").isNull())
    return {
        DISPATCH_TIMES: Append(new_events.where(~is_confirmation).drop(*ARRIVAL_KEY)),
        RESULT_MATCHES: Upsert(
            updated_matches.unionByName(null_key_events), ARRIVAL_KEY
        ),
    }


def _add_stored_events_in_range(
    state: Version, events: DataFrame, reach: int
) -> DataFrame:
    """Add the same orders' stored dispatches and matches within `reach` seconds of the batch.

    A stored match carries its own `sent_at`, so its dispatch does not need to be in range.
    """
    if RESULT_MATCHES not in state:
        return events
    earliest, latest = events.agg(F.min("at"), F.max("at")).first()
    if earliest is None:
        return events
    in_range = col("at").between(
        timestamp_literal(earliest) - interval_literal(reach),
        timestamp_literal(latest) + interval_literal(reach),
    )
    batch = OrderFilter.of(events.select("orders_id").distinct())
    for table in (DISPATCH_TIMES, RESULT_MATCHES):
        stored_events = batch.restrict_to_batch(state.read(table).where(in_range))
        events = events.unionByName(stored_events, allowMissingColumns=True)
    return materialize(events)
