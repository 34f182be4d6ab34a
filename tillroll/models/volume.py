"""Forecast daily receipt volume."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofweek,
    explode,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from tillroll.functions.money import null_to_zero
from tillroll.operators.pricing import tender_type
from tillroll.operators.selection import requires_receipt
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source


def receipt_volume_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    first_day: date = date(2024, 1, 18),
    days: int = 14,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Forecast daily card and cash receipt orders starting at `first_day`, alongside the actuals.

    The forecast is the weekday's long-run mean, scaled by the exponentially weighted ratio of
    recent actuals to their own weekday means. Only days before `first_day` are used, and a day's
    weight in the scaling halves every `half_life_days`.
    """
    start = lit(first_day)
    end = lit(first_day + timedelta(days=days - 1))
    day = col("day")
    # These windows run over one row per tender type and calendar day.
    tender_window = Window.partitionBy("tender_type")
    weekday_window = Window.partitionBy("tender_type", dayofweek(day))
    observed = when(day < start, col("actual"))
    # Smooth with one extra average day per weekday so a short history doesn't give a mean of zero.
    weekday_mean = (
        null_to_zero(F.sum(observed).over(weekday_window))
        + avg(observed).over(tender_window)
    ) / (count(observed).over(weekday_window) + 1)
    weight = when(day < start, F.pow(0.5, datediff(start, day) / half_life_days))
    weighted_actual = F.sum(weight * col("actual")).over(tender_window)
    weighted_baseline = F.sum(weight * col("usual")).over(tender_window)
    return (
        _daily_orders(Shop.open(spark, source).orders, start, end, settings)
        .withColumn("usual", weekday_mean)
        .withColumn("forecast", col("usual") * weighted_actual / weighted_baseline)
        .where(day >= start)
        .select("tender_type", day.alias("forecast_day"), "actual", "forecast")
    )


def _daily_orders(
    orders: DataFrame, start: Column, end: Column, settings: Settings
) -> DataFrame:
    """Return zero-filled daily order counts through `end` for tender types seen before `start`."""
    order_date = col("busy_day")
    tender_window = Window.partitionBy("tender_type").orderBy(order_date)
    fill_until = coalesce(date_sub(lead(order_date).over(tender_window), 1), end)
    return (
        orders.where(requires_receipt())
        .groupBy(
            tender_type(col("payment_method"), settings).alias("tender_type"),
            to_date("date_purchased").alias("busy_day"),
        )
        .count()
        .where(order_date <= end)
        .withColumns(
            {"since": F.min(order_date).over(tender_window), "until": fill_until}
        )
        .where(col("since") < start)
        .withColumn("day", explode(sequence(order_date, "until")))
        .withColumn("actual", when(col("day") == order_date, col("count")).otherwise(0))
    )
