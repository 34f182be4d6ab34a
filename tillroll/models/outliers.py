"""Outlier detection that flags pending receipts for review before printing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullif,
    signum,
    sqrt,
    struct,
    when,
)

from tillroll.functions.money import null_to_zero
from tillroll.operators.groups import lookup
from tillroll.operators.pricing import order_amounts
from tillroll.operators.selection import OrderFilter, is_eligible
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import materialize

_LINE_MEASURES = ("price", "quantity")
_ORDER_MEASURES = ("discount", "shipping")
_LOW_CARDINALITY_MEASURES = ("quantity", "shipping")

# Measures are natural logarithms stored as integer thousandths, so their sums are exact and
# scores do not depend on partitioning.
_LOG_UNIT = 1000
# The peer standard deviation has a 10% floor plus a prior (a factor of e) that shrinks with the
# peer count, so that neither a fixed price nor a small sample makes a small difference look extreme.
_MIN_SPREAD = 0.1 * _LOG_UNIT
_PRIOR_SPREAD = 1.0 * _LOG_UNIT


def unusual_receipts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    flag_from: float = 3.5,
) -> DataFrame:
    """Score each pending receipt by how far it deviates from the shop's typical values.

    Each score is an absolute leave-one-out z-score on a log scale. Unit price and quantity are
    compared with all sales of the same product, and the receipt gets its highest line score.
    Discount, as a percentage of the items total, and shipping are compared with all orders that
    have one. Quantity and shipping have low cardinality, so their scores are capped based on their
    empirical tail probability across the shop. `score` is the highest of the four, `reason` names
    that measure, and the receipt is `flagged` if its score is at least `flag_from`.
    """
    shop = Shop.open(spark, source)
    orders = materialize(_order_measures(shop, settings))
    pending = orders.where("pending")
    order_stats = orders.agg(struct(*map(_peer_stats, _ORDER_MEASURES))).scalar()
    pending_with_stats = _with_rarity(pending, orders, "shipping").withColumn(
        "usual", order_stats
    )
    order_scores = pending_with_stats.select(
        "orders_id",
        *(_outlier_score(name, col(f"usual.{name}_peers")) for name in _ORDER_MEASURES),
    )
    measures = (*_LINE_MEASURES, *_ORDER_MEASURES)
    score_columns = [f"{name}_score" for name in measures]
    score = col("score")
    reason = coalesce(*(when(col(f"{name}_score") == score, name) for name in measures))
    return (
        order_scores.join(_line_scores(shop.products, pending), "orders_id", "left")
        .fillna(0.0, score_columns)
        .withColumn("score", greatest(*score_columns))
        .select(
            "orders_id",
            score,
            when(score > 0, reason).alias("reason"),
            (score >= flag_from).alias("flagged"),
            *score_columns,
        )
    )


def _order_measures(shop: Shop, settings: Settings) -> DataFrame:
    orders = shop.orders.select("orders_id", is_eligible(settings).alias("pending"))
    discount = col("discount_amount")
    shipping = col("shipping_total")
    discount_percent = 100 * discount.cast("double") / greatest("items_total", lit(1))
    return order_amounts(orders, shop, settings).select(
        "orders_id",
        "pending",
        _on_log_scale(when(discount != 0, discount_percent)).alias("discount"),
        _on_log_scale(when(shipping != 0, shipping)).alias("shipping"),
    )


def _line_scores(products: DataFrame, pending: DataFrame) -> DataFrame:
    lines = products.select(
        "orders_id",
        "products_id",
        _on_log_scale(col("products_price")).alias("price"),
        _on_log_scale(col("products_quantity")).alias("quantity"),
    )
    product_stats = materialize(
        lines.groupBy("products_id").agg(*map(_peer_stats, _LINE_MEASURES))
    )
    pending_lines = _with_rarity(
        OrderFilter.of(pending).restrict_to_batch(lines), lines, "quantity"
    )
    return (
        lookup(materialize(pending_lines), product_stats, "products_id")
        .select(
            "orders_id",
            *(_outlier_score(name, col(f"{name}_peers")) for name in _LINE_MEASURES),
        )
        .groupBy("orders_id")
        .agg(
            *(F.max(f"{name}_score").alias(f"{name}_score") for name in _LINE_MEASURES)
        )
    )


def _with_rarity(df: DataFrame, population_df: DataFrame, measure: str) -> DataFrame:
    """Add `rarity`, the approximate z-score matching each value's empirical tail probability.

    It is null if no other row is at least as extreme. The log scale has about 50,000 distinct
    values, which bounds the size of the window and the broadcast.
    """
    value_counts = (
        population_df.groupBy(measure)
        .count()
        .dropna()
        .withColumn("side", explode(lit([-1, 1])))
    )
    side_window = Window.partitionBy("side")
    tail_count = F.sum("count").over(side_window.orderBy(col("side") * col(measure)))
    rarities = (
        value_counts.withColumn(
            "tail", (tail_count - 1) / F.sum("count").over(side_window)
        )
        .groupBy(measure)
        .agg(sqrt(-2 * log(F.min("tail"))).alias("rarity"))
    )
    return df.join(broadcast(rarities), measure, "left")


def _on_log_scale(value: Column) -> Column:
    """Apply a signed, fixed-point log1p transform, which supports zero and negative values."""
    return F.round(signum(value) * log1p(F.abs(value)) * _LOG_UNIT).cast("long")


def _peer_stats(measure: str) -> Column:
    """Aggregate a measure's count, sum and sum of squares for leave-one-out scoring."""
    value = col(measure)
    return struct(
        count(value).alias("n"),
        F.sum(value).cast("double").alias("total"),
        F.sum((value * value).cast("decimal(18,0)")).cast("double").alias("squares"),
    ).alias(f"{measure}_peers")


def _outlier_score(measure: str, peer_stats: Column) -> Column:
    value = col(measure)
    n_others = nullif(peer_stats["n"] - 1, lit(0))
    mean = (peer_stats["total"] - value) / n_others
    variance = (peer_stats["squares"] - value * value) / n_others - mean * mean
    stddev = sqrt(variance + _MIN_SPREAD**2 + _PRIOR_SPREAD**2 / n_others)
    z_score = null_to_zero(F.abs(value - mean) / stddev)
    if measure in _LOW_CARDINALITY_MEASURES:
        z_score = least(z_score, "rarity")
    return F.round(z_score, 3).alias(f"{measure}_score")
