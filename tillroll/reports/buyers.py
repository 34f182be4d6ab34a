"""Tax ID validation and buyer entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.columns import evaluate_once
from tillroll.functions.tax_ids import (
    clean_tax_id,
    extract_tax_id_digits,
    tax_id_validation_error,
)
from tillroll.functions.text import is_unset
from tillroll.operators.components import group_by_shared_values
from tillroll.operators.selection import requires_receipt
from tillroll.sources.shop import Shop, Source


def invalid_tax_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders whose receipt would be printed with an invalid tax ID."""
    raw_tax_id = col("customers_nip")
    return (
        Shop.open(spark, source)
        .orders.where(requires_receipt() & ~is_unset(raw_tax_id))
        .select(
            "orders_id",
            raw_tax_id,
            evaluate_once(clean_tax_id(raw_tax_id)).alias("cleaned"),
        )
        .withColumn("reason", tax_id_validation_error(col("cleaned")))
        .where(col("reason").isNotNull())
    )


def buyer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer accounts into buyers using connected components over shared tax IDs."""
    customer_tax_ids = Shop.open(spark, source).orders.select(
        col("customers_id").alias("member"),
        extract_tax_id_digits(col("customers_nip")).alias("value"),
    )
    return group_by_shared_values(customer_tax_ids).toDF(
        "customers_id", "group_id", "n_customers", "n_tax_ids"
    )
