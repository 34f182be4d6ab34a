"""Checks that order amounts are consistent and will pass the printer's validation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, row_number, when

from tillroll.functions.columns import explode_rows
from tillroll.functions.money import (
    AMOUNT_SUM_TYPE,
    CENT,
    MONEY_SUM_TYPE,
    null_to_zero,
    to_money,
)
from tillroll.functions.times import format_month
from tillroll.operators.items import rate_subtotals
from tillroll.operators.pricing import gross_lines, price_orders, printer_checks
from tillroll.operators.receipts import Receipts
from tillroll.operators.totals import has_class
from tillroll.settings import (
    FEE_CLASS,
    DETERMINISTIC_SETTINGS,
    SHIPPING_CLASS,
    SUBTOTAL_CLASS,
    TAX_CLASS,
    TOTAL_CLASS,
    Settings,
)
from tillroll.sources.shop import Shop, Source

# One unit in the last decimal place of the shop's stored amounts.
_STORED_PRECISION = Decimal("0.0001")


def printer_check_failures(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Return the pending receipts that would fail either of the printer's two arithmetic checks."""
    checks = [(lit(name), *amounts) for name, amounts in printer_checks().items()]
    return (
        Receipts.pending(Shop.open(spark, source), settings)
        .priced.select(
            "orders_id", explode_rows(*checks).alias("check_name", "expected", "actual")
        )
        .withColumn("gap", to_money(col("actual") - col("expected")))
        .where(col("gap") != 0)
    )


def discount_by_vat_rate(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Allocate each pending receipt's discount across VAT rates by the largest remainder method.

    Each rate with a positive gross gets its pro rata share rounded down. The remaining cents go to
    the largest remainders, with ties going to the higher rate, so the shares sum exactly.
    """
    receipts = Receipts.pending(Shop.open(spark, source), settings)
    discount_cents = (to_money(col("discount_amount")) * 100).cast("decimal(18,0)")
    discounted = receipts.priced.withColumn("cents", discount_cents).where("cents > 0")
    # An order has at most one row per integer VAT rate here, so the window partitions stay small.
    order_window = Window.partitionBy("orders_id")
    by_remainder = order_window.orderBy(
        expr("cents * gross % order_gross").desc(),
        col("vatrate").try_cast("double").desc(),
    )
    remaining_cents = col("cents") - F.sum("floor_cents").over(order_window)
    share_cents = col("floor_cents") + (
        row_number().over(by_remainder) <= remaining_cents
    ).cast("long")
    return (
        rate_subtotals(discounted, receipts.tables.products, settings, "cents")
        .groupBy("orders_id", "cents", "vatrate")
        .agg(to_money(F.sum("total")).alias("gross"))
        .where(col("gross") > 0)
        .withColumn("order_gross", F.sum("gross").over(order_window))
        .withColumn("floor_cents", expr("cents * gross DIV order_gross"))
        .withColumn("discount_share", to_money(share_cents * CENT))
        .withColumn("gross_after", to_money(col("gross") - col("discount_share")))
        .select("orders_id", "vatrate", "gross", "discount_share", "gross_after")
    )


def rounding_gap_report(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Summarize differences between computed and charged totals by month and resolution."""
    shop = Shop.open(spark, source)
    orders = shop.orders.select(
        "orders_id", format_month("date_purchased").alias("order_month")
    )
    kind = (
        when(col("n_lines") == 0, "no_products")
        .when(col("discounted"), "discounted")
        .when(col("diff") == 0, "exact")
        .when(col("adjustment") != 0, "corrected")
        .otherwise("ignored")
    )
    return (
        price_orders(orders, shop, settings)
        .groupBy("order_month", kind.alias("kind"))
        .agg(
            count("*").alias("n_orders"),
            F.sum("diff").cast(MONEY_SUM_TYPE).alias("diff_sum"),
            F.max(F.abs("diff")).alias("max_abs_diff"),
        )
    )


def totals_balance(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Pivot each order's totals rows by class and flag whether they sum to the amount charged."""
    value = col("value")
    discount_classes = settings.discount_classes
    known_classes = (
        SUBTOTAL_CLASS,
        SHIPPING_CLASS,
        FEE_CLASS,
        TAX_CLASS,
        TOTAL_CLASS,
        *discount_classes,
    )

    def sum_for_classes(amount: Column, *classes: str) -> Column:
        return null_to_zero(F.sum(when(has_class(*classes), amount))).cast(
            AMOUNT_SUM_TYPE
        )

    gap = expr("charged - (subtotal + shipping + fees - discounts)")
    return (
        Shop.open(spark, source)
        .totals.where(col("orders_id").isNotNull())
        .groupBy("orders_id")
        .agg(
            sum_for_classes(value, SUBTOTAL_CLASS).alias("subtotal"),
            sum_for_classes(value, SHIPPING_CLASS).alias("shipping"),
            sum_for_classes(value, FEE_CLASS).alias("fees"),
            sum_for_classes(F.abs(value), *discount_classes).alias("discounts"),
            sum_for_classes(value, TOTAL_CLASS).alias("charged"),
            (count("*") - count_if(has_class(*known_classes))).alias("n_unknown"),
        )
        .withColumn("gap", gap.cast(AMOUNT_SUM_TYPE))
        .withColumn("balanced", F.abs("gap") <= settings.rounding_tolerance)
    )


def line_amount_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines whose gross price times quantity differs from the gross total, with the cause."""
    net_price = col("products_price")
    net_total = col("final_price")
    net_diff = F.abs(net_total - net_price * col("products_quantity"))
    cause = (
        when(net_diff.isNull() | col("products_tax").isNull(), "missing_value")
        .when(net_diff <= _STORED_PRECISION, "rounding")
        .when(net_total == net_price, "unit_only")
        .otherwise("other")
    )
    return (
        gross_lines(Shop.open(spark, source).products)
        .fillna(0, ["price", "item_total"])
        .select(
            "orders_products_id",
            "orders_id",
            "price",
            "item_total",
            (col("price") * null_to_zero("products_quantity"))
            .cast(MONEY_SUM_TYPE)
            .alias("expected"),
            cause.alias("cause"),
        )
        .where(col("expected") != col("item_total"))
    )
