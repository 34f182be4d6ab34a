"""Reports that use fixed-size sketches to avoid shuffling every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    to_date,
)

from tillroll.functions.times import format_month
from tillroll.operators.history import sent_entries
from tillroll.operators.selection import requires_receipt
from tillroll.operators.totals import attach_charge
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source

OVERALL = "all"


def approx_receipt_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 charge of orders requiring a receipt, by month and overall.

    Each quantile is an observed charge with a relative rank error of at most about 1 / `accuracy`.
    """
    shop = Shop.open(spark, source)
    orders = shop.orders.where(requires_receipt()).select(
        "orders_id", format_month("date_purchased").alias("order_month")
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "charge", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        attach_charge(orders, shop.totals)
        .where(col("charge").isNotNull())
        .rollup("order_month")
        .agg(
            count("*").alias("n_orders"),
            *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
        .fillna(OVERALL, ["order_month"])
    )


def approx_distinct_buyers(
    spark: SparkSession, source: Source, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct customers with a receipt per day, per month and overall.

    Builds one HyperLogLog sketch with 2**`precision` registers per day, then merges the daily
    sketches for the longer periods. The default precision has a standard error of about 0.8%.
    """
    shop = Shop.open(spark, source)
    buyers = shop.orders.select("orders_id", "customers_id").where(
        "customers_id IS NOT NULL"
    )
    day = col("day")
    periods = array(day.cast("string"), format_month(day), lit(OVERALL))
    return (
        shop.register.where(col("receipts_date_sell").isNotNull())
        .join(buyers, "orders_id")
        .groupBy(to_date("receipts_date_sell").alias("day"))
        .agg(
            count("*").alias("n_receipts"),
            hll_sketch_agg("customers_id", precision).alias("buyers"),
        )
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_receipts").alias("n_receipts"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("n_buyers"),
        )
    )


def approx_looping_orders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    one_in: int = 500,
) -> DataFrame:
    """Find orders that account for at least 1 / `one_in` of the status log's sent entries.

    A frequent-items sketch returns at most 2 * `one_in` candidates with no false negatives.
    A second scan counts the entries per candidate, so the reported counts are exact.
    """
    sent = sent_entries(Shop.open(spark, source).history, settings)
    sent = sent.where(col("orders_id").isNotNull()).select("orders_id")
    candidates = sent.freqItems(["orders_id"], 0.5 / one_in).select(
        explode("orders_id_freqItems").alias("candidate")
    )
    # Non-candidates are grouped under a null key, so the same scan also yields the total.
    return (
        sent.join(broadcast(candidates), col("orders_id") == col("candidate"), "left")
        .groupBy("candidate")
        .agg(count("*").alias("n_entries"))
        .agg(collect_list(struct("candidate", "n_entries")), F.sum("n_entries"))
        .toDF("counts", "total")
        .select(inline("counts"), "total")
        .where(
            col("candidate").isNotNull() & (col("n_entries") * one_in >= col("total"))
        )
        .select(col("candidate").alias("orders_id"), "n_entries")
    )
