"""Live printer metrics, computed as streaming aggregations that do not depend on arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    octet_length,
    struct,
    to_date,
    when,
    window,
)

from tillroll.functions.money import null_to_zero
from tillroll.operators.payloads import inspect_posts
from tillroll.operators.results import (
    ARRIVAL_KEY,
    classify_results,
    is_terminal,
    is_error,
    is_success,
)
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import PAYLOADS, RESULTS
from tillroll.sources.shop import stream_shop_table
from tillroll.sources.store import Store
from tillroll.streaming.publishing import Feed

ORDER_STATUS = "order_status"
PAYLOAD_HEALTH = "payload_health"
ERROR_RATES = "error_rates"


def order_status_feed(results: DataFrame, settings: Settings) -> Feed:
    """Build a feed of each order's latest outcome and error count from parsed results."""
    latest = F.max(
        struct(*ARRIVAL_KEY, col("new_status").alias("orders_status"), "errorcode")
    )
    latest_columns = [
        latest[name].alias(name)
        for name in ("orders_status", "errorcode", *ARRIVAL_KEY)
    ]
    outcomes = (
        classify_results(results, settings)
        .groupBy("orders_id")
        .agg(*latest_columns, count_if(is_error()).alias("n_errors"))
    )
    return Feed.upserting(ORDER_STATUS, outcomes, "orders_id")


def payload_health_feed(posts: DataFrame) -> Feed:
    """Build a feed of daily raw post counts by kind: ok, no_results, empty or malformed."""
    n_results = null_to_zero(array_size("results"))
    kind = coalesce("reason", when(n_results == 0, "no_results").otherwise("ok"))
    health = (
        inspect_posts(posts)
        .groupBy(to_date("received_at").alias("received_day"), kind.alias("kind"))
        .agg(
            count("*").alias("n_payloads"),
            F.sum(n_results).alias("n_results"),
            F.sum(null_to_zero(octet_length("body"))).alias("n_bytes"),
        )
    )
    return Feed.upserting(PAYLOAD_HEALTH, health, "received_day", "kind")


def error_rates_feed(
    results: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> Feed:
    """Build a feed of error rates for completed attempts over sliding windows of arrival time."""
    n_errors = count_if(is_error())
    n_printed = count_if(is_success())
    rates = (
        results.where(is_terminal())
        .groupBy(window("received_at", length, slide)["start"].alias("window_start"))
        .agg(
            n_errors.alias("n_errors"),
            n_printed.alias("n_printed"),
            (n_errors / (n_errors + n_printed)).alias("error_rate"),
        )
    )
    return Feed.upserting(ERROR_RATES, rates, "window_start")


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return each order's latest print outcome. Older results never overwrite it."""
    feed = order_status_feed(stream_shop_table(spark, data_dir, RESULTS), settings)
    return feed.run(Store(spark, state_dir), every).read(ORDER_STATUS)


def stream_payload_health(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return daily payload, result and byte counts for valid and invalid posts."""
    feed = payload_health_feed(stream_shop_table(spark, data_dir, PAYLOADS))
    return feed.run(Store(spark, state_dir), every).read(PAYLOAD_HEALTH)


def stream_error_rates(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return printer error rates over one-hour windows sliding every 15 minutes."""
    feed = error_rates_feed(stream_shop_table(spark, data_dir, RESULTS))
    return feed.run(Store(spark, state_dir), every).read(ERROR_RATES)
