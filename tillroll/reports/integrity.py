"""Referential integrity and consistency checks across the shop's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillroll.operators.history import log_entries
from tillroll.sources.schemas import HISTORY, PRODUCTS, REGISTER, RESULTS, TOTALS
from tillroll.sources.shop import Shop, Source


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with no matching order, by table and order ID."""
    shop = Shop.open(spark, source)
    row_counts = (
        shop.table(table_name)
        .groupBy("orders_id")
        .agg(lit(table_name).alias("table_name"), count("*").alias("n_rows"))
        for table_name in (PRODUCTS, TOTALS, HISTORY, REGISTER, RESULTS)
    )
    return (
        reduce(DataFrame.unionByName, row_counts)
        .join(
            shop.orders.select("orders_id", lit(True).alias("known")),
            "orders_id",
            "left",
        )
        .where(col("known").isNull())
        .select("table_name", "orders_id", "n_rows")
    )


def status_history_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose latest logged status is missing or differs, e.g. after a manual edit."""
    shop = Shop.open(spark, source)
    latest_entry = F.max(struct("at", "status"))
    latest_statuses = (
        log_entries(shop.history)
        .groupBy("orders_id")
        .agg(
            latest_entry["status"].alias("logged_status"),
            latest_entry["at"].alias("logged_at"),
        )
    )
    finding = when(col("logged_status").isNull(), "no_history").when(
        ~col("orders_status").eqNullSafe(col("logged_status")), "differs"
    )
    return (
        shop.orders.select("orders_id", "orders_status")
        .join(latest_statuses, "orders_id", "left")
        .withColumn("finding", finding)
        .where(col("finding").isNotNull())
        .select("orders_id", "finding", "orders_status", "logged_status", "logged_at")
    )
