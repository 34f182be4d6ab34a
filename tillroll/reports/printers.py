"""Printer health reports covering stuck orders, errors and print latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    regexp_replace,
    sha2,
    struct,
    to_date,
    trim,
    when,
)

from tillroll.functions.text import is_unset, null_to_empty
from tillroll.functions.times import (
    parse_time,
    periods_between,
    seconds_between,
    timestamp_literal,
)
from tillroll.operators.groups import Groups, lookup
from tillroll.operators.history import first_prints, log_entries, sent_entries
from tillroll.operators.payloads import parse_posts
from tillroll.operators.percentiles import percentile, ranked_histogram
from tillroll.operators.register import with_series
from tillroll.operators.results import ARRIVAL_KEY, is_error, is_printed, is_success
from tillroll.operators.selection import OrderFilter
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import materialize


def stranded_orders(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Classify orders stuck in the sent status as unanswered, in progress, failed or printed."""
    shop = Shop.open(spark, source)
    stuck = shop.orders.where(col("orders_status") == settings.sent_status).select(
        "orders_id"
    )
    results = _all_results(shop, "orders_id", "status", "errorcode").fillna(0)
    cause = (
        when(bool_or(is_printed()), "printed")
        .when(bool_or(is_error()), "failed")
        .otherwise("in_progress")
    )
    result_summary = results.groupBy("orders_id").agg(
        cause.alias("cause"), count("*").alias("n_reports")
    )
    last_sent = (
        sent_entries(OrderFilter.of(stuck).restrict_to_batch(shop.history), settings)
        .groupBy("orders_id")
        .agg(F.max("date_added").alias("last_logged_at"))
    )
    waiting_hours = periods_between(
        col("last_logged_at"), timestamp_literal(settings.now()), seconds=3600
    )
    return (
        stuck.join(result_summary, "orders_id", "left")
        .fillna({"cause": "unanswered", "n_reports": 0})
        .join(last_sent, "orders_id", "left")
        .withColumn("waiting_hours", waiting_hours)
    )


def resent_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicates of earlier payloads, each of which gets applied and logged again.

    Bodies are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    digests = materialize(
        Shop.open(spark, source)
        .payloads.where(~is_unset("body"))
        .select(sha2("body", 256).alias("digest"), "payload_id", "received_at")
    )
    delay_seconds = seconds_between(col("original.received_at"), col("received_at"))
    return (
        Groups.of(digests, "digest")
        .ordered_by("payload_id")
        .with_aggregate("original", F.min(struct("payload_id", "received_at")))
        .numbered("occurrence")
        .rows()
        .where(col("occurrence") > 1)
        .select(
            "payload_id",
            col("original.payload_id").alias("first_payload_id"),
            (col("occurrence") - 1).alias("copy_no"),
            delay_seconds.alias("delay_seconds"),
        )
    )


def print_error_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize errors by code and message pattern, counting affected orders that later printed."""
    results = Shop.open(spark, source).results
    arrival_key = struct(*ARRIVAL_KEY)
    message_pattern = regexp_replace(trim(null_to_empty("errorstr")), r"\d+", "#")
    errors = materialize(
        results.where(is_error())
        .groupBy("errorcode", message_pattern.alias("pattern"), "orders_id")
        .agg(
            count("*").alias("n_errors"),
            F.max(arrival_key).alias("last_error"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    successes = (
        results.where(is_success())
        .groupBy("orders_id")
        .agg(F.max(arrival_key).alias("last_success"))
    )
    error_keys = ["errorcode", "pattern"]
    recoveries = (
        lookup(errors, successes, "orders_id")
        .groupBy(*error_keys)
        .agg(count_if(col("last_success") > col("last_error")).alias("n_recovered"))
    )
    return (
        errors.groupBy(*error_keys)
        .agg(
            F.sum("n_errors").alias("n_errors"),
            count("orders_id").alias("n_orders"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(recoveries, error_keys, "left")
        .fillna(0, ["n_recovered"])
        .select(
            *error_keys,
            "n_errors",
            "n_orders",
            "n_recovered",
            "first_seen",
            "last_seen",
        )
    )


def print_latency(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Compute the exact p50, p95 and maximum latency from dispatch to print, per day."""
    latencies = first_prints(
        log_entries(Shop.open(spark, source).history), settings
    ).select(
        to_date("sent_at").alias("sent_day"),
        seconds_between(col("sent_at"), col("printed_at")).alias("latency"),
    )
    return (
        ranked_histogram(latencies, "latency", "sent_day")
        .groupBy("sent_day")
        .agg(
            F.sum("n_rows").alias("n_sent"),
            F.sum("n_values").alias("n_printed"),
            percentile("latency", 50).alias("p50_seconds"),
            percentile("latency", 95).alias("p95_seconds"),
            F.max("latency").alias("max_seconds"),
        )
    )


def printer_clock_offsets(
    spark: SparkSession, source: Source, tolerance_seconds: int = 900
) -> DataFrame:
    """Measure clock skew per printer and day as the reported sale time minus the arrival time.

    Delivery latency means an accurate clock shows a small negative offset. The tolerance
    applies to the median because individual payloads can arrive days late.
    """
    results = _all_results(
        Shop.open(spark, source), "status", "nodoc", "date", "received_at"
    )
    offsets = with_series(results.where(is_printed()), "nodoc").select(
        "series",
        to_date("received_at").alias("received_day"),
        seconds_between(col("received_at"), parse_time(col("date"))).alias("offset"),
    )
    median_offset = percentile("offset", 50)
    return (
        ranked_histogram(offsets, "offset", "series", "received_day")
        .groupBy("series", "received_day")
        .agg(
            F.sum("n_rows").alias("n_prints"),
            F.sum("n_values").alias("n_dated"),
            median_offset.alias("median_offset_seconds"),
            (F.abs(median_offset) > tolerance_seconds).alias("clock_off"),
        )
    )


def _all_results(shop: Shop, *columns: str) -> DataFrame:
    """Union the structured printer results with those parsed from raw XML payloads."""
    parsed_results = parse_posts(shop.payloads).where(col("pos").isNotNull())
    return shop.results.select(*columns).unionByName(parsed_results.select(*columns))
