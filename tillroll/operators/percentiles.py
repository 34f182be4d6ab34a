"""Exact percentiles of integer measures, such as seconds, computed from histograms.

Only each group's distinct values are sorted, so the cost after the first aggregation depends on
the range of the measure rather than the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def ranked_histogram(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Build each group's ranked histogram: `n_rows` per value, of which `n_values` are non-null."""
    group_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, measure)
        .agg(count("*").alias("n_rows"), count(measure).alias("n_values"))
        .withColumn("last_rank", F.sum("n_values").over(group_window.orderBy(measure)))
        .withColumn("group_values", F.sum("n_values").over(group_window))
    )


def percentile(measure: str, percent: int) -> Column:
    """Aggregate `ranked_histogram` rows to the value at rank ceil(percent% of non-null values)."""
    reaches_rank = col("last_rank") * 100 >= col("group_values") * percent
    return F.min(when(reaches_rank, col(measure)))
