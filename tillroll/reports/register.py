"""Audits of the receipt register against orders and printer results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    when,
)

from tillroll.functions.text import null_to_empty
from tillroll.functions.times import format_month, parse_time
from tillroll.operators.components import group_by_shared_values
from tillroll.operators.groups import Groups
from tillroll.operators.payloads import parse_results
from tillroll.operators.pricing import tender_type
from tillroll.operators.register import numbered_prints, printed_receipts, with_series
from tillroll.operators.results import ARRIVAL_KEY
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import materialize

# Length of the hex digest prefix used as a bucket key. Three gives 4096 even buckets per stratum.
_BUCKET_DIGITS = 3


def register_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Reconcile order statuses with the register and return the most severe mismatch per order."""
    shop = Shop.open(spark, source)
    orders = shop.orders.select(
        "orders_id", "orders_status", "invoice_dokument", lit(True).alias("known")
    )
    entries = shop.register.select(
        "orders_id", "receipts_nr", lit(True).alias("registered")
    )
    is_marked_printed = col("orders_status").eqNullSafe(settings.printed_status)
    finding = (
        when(col("known").isNull(), "unknown_order")
        .when(col("registered").isNull(), when(is_marked_printed, "not_registered"))
        .when(col("invoice_dokument") != 0, "invoice_order")
        .when(~is_marked_printed, "not_marked_printed")
        .when(null_to_empty("receipts_nr") == "", "no_number")
    )
    return (
        orders.join(entries, "orders_id", "full")
        .select("orders_id", finding.alias("finding"), "orders_status", "receipts_nr")
        .where(col("finding").isNotNull())
    )


def register_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the raw payloads against the register to find missing or stale entries."""
    shop = Shop.open(spark, source)
    reported_at = parse_time(col("date"))
    time_differs = reported_at.isNotNull() & ~reported_at.eqNullSafe(
        col("receipts_date_sell")
    )
    finding = (
        when(col("registered").isNull(), "missing")
        .when(~col("receipts_nr").eqNullSafe(col("nodoc")), "number")
        .when(time_differs, "sale_date")
    )
    return (
        printed_receipts(parse_results(shop.payloads), shop.orders)
        .join(shop.register.withColumn("registered", lit(True)), "orders_id", "left")
        .select(
            "orders_id",
            finding.alias("finding"),
            col("nodoc").alias("reported_nr"),
            col("receipts_nr").alias("registered_nr"),
            "payload_id",
        )
        .where(col("finding").isNotNull())
    )


def receipt_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find ranges of counters missing from the register within each printer's series."""
    receipts = with_series(Shop.open(spark, source).register, "receipts_nr")
    counter = col("counter")
    previous = col("previous")
    return (
        Groups.of(receipts.select("series", counter), "series")
        .ordered_by("counter")
        .with_previous("previous", counter)
        .rows()
        .where(counter - previous > 1)
        .select(
            "series",
            (previous + 1).alias("gap_from"),
            (counter - 1).alias("gap_to"),
            (counter - previous - 1).alias("n_missing"),
        )
    )


def double_printed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders reported under multiple receipt numbers, whose sale was double-counted."""
    report = struct(*ARRIVAL_KEY, "nodoc")
    return (
        numbered_prints(Shop.open(spark, source).results)
        .groupBy("orders_id")
        .agg(
            count_distinct("nodoc").alias("n_numbers"),
            count("*").alias("n_reports"),
            F.min(report)["nodoc"].alias("first_nr"),
            F.max(report)["nodoc"].alias("last_nr"),
        )
        .where(col("n_numbers") > 1)
    )


def receipt_conflict_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of orders sharing receipt numbers, to correct each as a unit."""
    shop = Shop.open(spark, source)
    registered = shop.register.where(col("receipts_nr") != "").select(
        "orders_id", "receipts_nr"
    )
    reported = numbered_prints(shop.results).select("orders_id", "nodoc")
    components = group_by_shared_values(
        registered.union(reported).toDF("member", "value"), with_loners=False
    )
    return components.toDF("orders_id", "group_id", "n_orders", "n_numbers")


def audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    one_in: int = 50,
    salt: str = "audit:",
) -> DataFrame:
    """Return a deterministic sample of the register, stratified by month and tender type.

    Takes the ceil(size / `one_in`) receipts per stratum with the smallest SHA-256 of `salt` and
    the order ID, so an auditor can reproduce the sample. To avoid sorting whole strata, counts
    per digest prefix identify the buckets that contribute rows, and only those are ranked.
    """
    digest = sha2(concat(lit(salt), col("orders_id").cast("string")), 256)
    stratum_keys = ["sale_month", "tender_type"]
    bucket_keys = [*stratum_keys, "prefix"]
    receipts = Shop.open(spark, source).register.select(
        "orders_id",
        format_month("receipts_date_sell").alias("sale_month"),
        tender_type(col("receipts_payment_type"), settings).alias("tender_type"),
        "receipts_nr",
        digest.alias("digest"),
        substring(digest, 1, _BUCKET_DIGITS).alias("prefix"),
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    sample_size = expr(f"(stratum_size + {one_in - 1}) DIV {one_in}")
    n_preceding = F.sum("count").over(stratum_window.orderBy("prefix")) - col("count")
    sampled_buckets = materialize(
        receipts.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("places", sample_size - n_preceding)
        .where(col("places") > 0)
    )
    return (
        receipts.join(sampled_buckets, bucket_keys)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*bucket_keys).orderBy("digest")),
        )
        .where(col("place") <= col("places"))
        .select("orders_id", *stratum_keys, "receipts_nr", "stratum_size")
    )
