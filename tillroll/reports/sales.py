"""Sales and payment reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    to_date,
    translate,
    trim,
    trunc,
    when,
)

from tillroll.functions.money import AMOUNT_SUM_TYPE, MONEY_SUM_TYPE, null_to_zero
from tillroll.functions.tax_ids import extract_tax_id_digits
from tillroll.functions.text import null_to_empty
from tillroll.functions.times import format_month
from tillroll.operators.groups import Groups, lookup
from tillroll.operators.items import rate_subtotals
from tillroll.operators.pricing import (
    gross_lines,
    price_orders,
    tender_split,
    tender_type,
)
from tillroll.operators.selection import requires_receipt
from tillroll.operators.totals import attach_charge, discount_rows, discount_aggregates
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import materialize

ALL = "all"


def daily_takings(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Aggregate registered receipts and revenue by day, to reconcile with printers' daily reports.

    Receipts without a sale date are grouped into one row with a null `month_to_date`.
    """
    shop = Shop.open(spark, source)
    sale_day = col("sale_day")
    sales = shop.register.select(
        "orders_id", to_date("receipts_date_sell").alias("sale_day")
    )
    orders = shop.orders.select("orders_id", "payment_method").join(sales, "orders_id")
    sum_exprs = [
        null_to_zero(F.sum(name)).cast(MONEY_SUM_TYPE).alias(name)
        for name in ("gross", "card", "cash")
    ]
    daily_totals = (
        tender_split(price_orders(orders, shop, settings), settings)
        .withColumnRenamed("total", "gross")
        .groupBy(sale_day)
        .agg(count("*").alias("n_receipts"), *sum_exprs)
    )
    month_window = Window.partitionBy(trunc(sale_day, "month")).orderBy(sale_day)
    running_total = F.sum(col("card") + col("cash")).over(month_window)
    return daily_totals.withColumn(
        "month_to_date", when(sale_day.isNotNull(), running_total).cast(MONEY_SUM_TYPE)
    )


def vat_summary(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Sum registered sales before discounts by month and printed VAT rate, split into net and VAT.

    VAT is rounded once per month and rate. The row with rate 'all' is the monthly subtotal.
    """
    shop = Shop.open(spark, source)
    orders = _sale_months(shop.register).join(
        shop.orders.select("orders_id"), "orders_id"
    )
    priced_orders = price_orders(orders, shop, settings)
    rate = col("vatrate").try_cast("decimal(7,4)")
    vat = when(rate > 0, col("gross") * rate / (rate + 100)).otherwise(0)
    return (
        rate_subtotals(priced_orders, shop.products, settings, "sale_month")
        .groupBy("sale_month", "vatrate")
        .agg(F.sum("n_items").alias("n_items"), F.sum("total").alias("gross"))
        .withColumn("vat", vat.cast(MONEY_SUM_TYPE))
        .groupingSets(
            [("sale_month", "vatrate"), ("sale_month",)], "sale_month", "vatrate"
        )
        .agg(
            F.sum("n_items").alias("n_items"),
            F.sum("gross").cast(MONEY_SUM_TYPE).alias("gross"),
            F.sum("vat").cast(MONEY_SUM_TYPE).alias("vat"),
        )
        .fillna(ALL, ["vatrate"])
        .withColumn("net", (col("gross") - col("vat")).cast(MONEY_SUM_TYPE))
    )


def top_products(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return the top `places` products per month by gross value on registered receipts."""
    shop = Shop.open(spark, source)
    lines = gross_lines(shop.products).where(col("products_id").isNotNull())
    rank_window = Window.partitionBy("sale_month").orderBy(desc("gross"), "products_id")
    return (
        lookup(lines, _sale_months(shop.register), "orders_id")
        .groupBy("sale_month", "products_id")
        .agg(
            null_to_zero(F.sum("item_total")).cast(MONEY_SUM_TYPE).alias("gross"),
            null_to_zero(F.sum("products_quantity"))
            .cast(AMOUNT_SUM_TYPE)
            .alias("quantity"),
            count_distinct("orders_id").alias("n_receipts"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("sale_month", "place", "products_id", "gross", "quantity", "n_receipts")
    )


def tax_id_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate charges on registered receipts by business buyer's tax ID and month."""
    shop = Shop.open(spark, source)
    buyers = shop.orders.select(
        "orders_id", extract_tax_id_digits(col("customers_nip")).alias("tax_id")
    )
    sale_months = shop.register.select(
        "orders_id", format_month("receipts_date_sell").alias("sale_month")
    )
    sales = buyers.where(col("tax_id").isNotNull()).join(sale_months, "orders_id")
    charge = null_to_zero("charge")
    return (
        attach_charge(sales, shop.totals)
        .groupBy("tax_id", "sale_month")
        .agg(
            count("*").alias("n_receipts"),
            F.sum(charge).cast(AMOUNT_SUM_TYPE).alias("amount"),
            F.max(charge).alias("largest"),
        )
    )


def payment_method_mix(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Aggregate receipt order counts and charges by raw payment method value.

    `near_miss` flags a card method that is classified as cash only because of case or padding.
    """
    shop = Shop.open(spark, source)
    orders = shop.orders.where(requires_receipt()).select("orders_id", "payment_method")
    method = col("payment_method")
    raw_tender = tender_type(method, settings)
    normalized_tender = tender_type(
        translate(trim(method), ascii_uppercase, ascii_lowercase), settings
    )
    method_totals = materialize(
        attach_charge(orders, shop.totals)
        .groupBy(method)
        .agg(count("*").alias("n_orders"), F.sum("charge").alias("amount"))
    )
    return method_totals.select(
        method,
        raw_tender.alias("tender_type"),
        ((raw_tender == "cash") & (normalized_tender == "card")).alias("near_miss"),
        "n_orders",
        null_to_zero("amount").cast(AMOUNT_SUM_TYPE).alias("amount"),
        (col("n_orders") / method_totals.select(F.sum("n_orders")).scalar()).alias(
            "order_share"
        ),
    )


def discount_usage(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Compute the total granted per coupon or rebate, and the amount not shown on any receipt."""
    shop = Shop.open(spark, source)
    discounts = Groups.of(discount_rows(shop.totals, settings), "orders_id").lookup(
        shop.orders.select("orders_id")
    )
    discount_keys = ["discount_class", "discountname"]
    granted = (
        discounts.summarize(
            [
                col("class").alias("discount_class"),
                null_to_empty("title").alias("discountname"),
            ],
            count("*").alias("n_rows"),
            F.sum("amount").alias("amount"),
        )
        .groupBy(*discount_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_orders"),
            F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("granted"),
        )
    )
    shown = (
        discounts.summarize([], *discount_aggregates(settings))
        .groupBy(*discount_keys)
        .agg(F.sum("discount_amount").alias("shown"))
    )
    not_shown = (col("granted") - null_to_zero("shown")).cast(AMOUNT_SUM_TYPE)
    return (
        granted.join(shown, discount_keys, "left")
        .withColumn("not_shown", not_shown)
        .drop("shown")
    )


def _sale_months(register: DataFrame) -> DataFrame:
    dated_entries = register.where(col("receipts_date_sell").isNotNull())
    return dated_entries.select(
        "orders_id", format_month("receipts_date_sell").alias("sale_month")
    )
