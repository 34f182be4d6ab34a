"""Data quality checks on the product names, VAT rates and order lines printed on receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, struct, to_date

from tillroll.functions.money import MONEY_SUM_TYPE, null_to_zero, printed_vat_rate
from tillroll.functions.text import truncate_to_bytes, null_to_empty
from tillroll.operators.groups import lookup
from tillroll.operators.pricing import gross_lines
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source


def printed_name_collisions(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Find names shared by multiple products after truncation to the printer's byte limit."""
    printed_name = truncate_to_bytes(
        null_to_empty("products_name"), settings.name_bytes
    )
    line_counts = (
        Shop.open(spark, source)
        .products.where(col("products_id").isNotNull())
        .groupBy(
            printed_name.alias("printed_name"),
            "products_id",
            printed_vat_rate("products_tax").alias("rate"),
        )
        .count()
    )
    return (
        line_counts.groupBy("printed_name")
        .agg(
            count_distinct("products_id").alias("n_products"),
            F.min("products_id").alias("first_product"),
            F.sum("count").alias("n_lines"),
            count_distinct("rate").alias("n_rates"),
        )
        .where(col("n_products") > 1)
    )


def vat_rate_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the days on which a product's VAT rate changed, since printers may reject the new rate.

    The daily rate is the most frequent one on that day's lines, with ties going to the higher rate.
    """
    shop = Shop.open(spark, source)
    lines = shop.products.where("products_id IS NOT NULL AND products_tax IS NOT NULL")
    order_dates = shop.orders.where(col("date_purchased").isNotNull()).select(
        "orders_id", to_date("date_purchased").alias("change_day")
    )
    # The window input has one row per product and day, regardless of sales volume.
    product_window = Window.partitionBy("products_id").orderBy("change_day")
    return (
        lookup(lines, order_dates, "orders_id")
        .groupBy("products_id", "change_day", col("products_tax").alias("new_rate"))
        .agg(count("*").alias("n_lines"))
        .groupBy("products_id", "change_day")
        .agg(F.max(struct("n_lines", "new_rate")).alias("usual"))
        .withColumn("old_rate", lag("usual.new_rate").over(product_window))
        .select(
            "products_id", "change_day", "old_rate", "usual.new_rate", "usual.n_lines"
        )
        .where(col("old_rate") != col("new_rate"))
    )


def repeated_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate lines within an order and the gross amount they add to its receipt."""
    amount_cols = ("products_price", "products_quantity", "products_tax", "final_price")
    duplicate_lines = (
        Shop.open(spark, source)
        .products.where("orders_id IS NOT NULL AND products_id IS NOT NULL")
        .groupBy("orders_id", "products_id", *amount_cols)
        .agg(
            F.min("orders_products_id").alias("first_line_id"),
            (count("*") - 1).alias("n_copies"),
        )
        .where(col("n_copies") > 0)
    )
    surplus_gross = (null_to_zero("item_total") * col("n_copies")).cast(MONEY_SUM_TYPE)
    return gross_lines(duplicate_lines).select(
        "first_line_id",
        "orders_id",
        "products_id",
        "n_copies",
        surplus_gross.alias("surplus_gross"),
    )
