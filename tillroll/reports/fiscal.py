"""Tax audit reports for reconciliation against the printers' fiscal memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    struct,
    to_date,
    trim,
    upper,
    when,
)

from tillroll.functions.money import AMOUNT_SUM_TYPE, MONEY_SUM_TYPE, null_to_zero
from tillroll.functions.times import format_month, seconds_between
from tillroll.operators.groups import Groups
from tillroll.operators.pricing import price_orders
from tillroll.operators.register import with_series
from tillroll.operators.selection import requires_receipt
from tillroll.operators.totals import attach_charge
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source


def printer_daily_reports(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Compute the expected counter range and totals for each printer's daily report.

    Receipts of deleted orders are included because the printer counted them. Within each day's
    counter range, `n_unregistered` counts counters with no register entry anywhere in the series,
    and `n_misdated` counts those whose entries are all undated or dated on other days.
    """
    shop = Shop.open(spark, source)
    # A dense rank per series gives the number of distinct counters between any two counters.
    ranked_receipts = (
        Groups.of(_numbered_receipts(shop), "series")
        .ordered_by("counter", "orders_id")
        .with_previous("previous", col("counter"))
        .with_running_count("rank", ~col("counter").eqNullSafe(col("previous")))
        .rows()
    )
    n_registered = F.max("rank") - F.min("rank") + 1
    return _daily_totals(
        ranked_receipts,
        shop,
        settings,
        (F.max("counter") - F.min("counter") + 1 - n_registered).alias(
            "n_unregistered"
        ),
        (n_registered - count_distinct("counter")).alias("n_misdated"),
    )


def closing_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Reconcile each printer's daily report with the register and flag the first mismatch.

    Uses the latest submitted report per series and day. Series matching ignores case and padding.
    Reports without a series or date are excluded, and a missing value counts as a mismatch.
    """
    shop = Shop.open(spark, source)
    normalized_series = upper(trim("series")).alias("series")
    report = struct(
        "closing_id", "first_counter", "last_counter", "n_receipts", "gross"
    )
    latest_closings = (
        shop.closings.groupBy(normalized_series, to_date("closed_at").alias("sale_day"))
        .agg(F.max(report).alias("closing"))
        .where("series != '' AND sale_day IS NOT NULL")
    )
    receipts = _numbered_receipts(shop).withColumn("series", normalized_series)
    register_totals = _daily_totals(receipts, shop, settings)
    closing = col("closing")

    def has_mismatch(col_name: str) -> Column:
        return ~closing[col_name].eqNullSafe(col(col_name))

    finding = (
        when(closing.isNull(), "no_closing")
        .when(has_mismatch("n_receipts"), "count_differs")
        .when(
            has_mismatch("first_counter") | has_mismatch("last_counter"),
            "counters_differ",
        )
        .when(has_mismatch("gross"), "gross_differs")
        .otherwise("agrees")
    )
    return (
        latest_closings.join(register_totals, ["series", "sale_day"], "full")
        .withColumns(
            {col_name: null_to_zero(col_name) for col_name in ("n_receipts", "gross")}
        )
        .select(
            "series",
            "sale_day",
            "closing.closing_id",
            finding.alias("finding"),
            closing["n_receipts"].alias("n_printed"),
            col("n_receipts").alias("n_registered"),
            (closing["gross"] - col("gross")).cast(AMOUNT_SUM_TYPE).alias("gross_gap"),
        )
    )


def receipt_sequence_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate or out-of-order receipts within each printer's series.

    A receipt is 'repeated' if its counter equals the previous one, dated or not, and 'backdated'
    if it was sold before the previous dated receipt. Null dates sort last among equal counters.
    """
    receipts = _numbered_receipts(Shop.open(spark, source))
    sort_keys = ("counter", "undated", "sold_at", "orders_id")
    sold_at = col("sold_at")
    previous = col("previous")
    is_duplicate = col("counter") == previous["counter"]
    finding = when(is_duplicate, "repeated").when(
        sold_at < previous["sold_at"], "backdated"
    )
    return (
        Groups.of(receipts.withColumn("undated", sold_at.isNull()), "series")
        .ordered_by(*sort_keys)
        .with_previous("previous", struct(*sort_keys))
        .with_running_max("dated", when(sold_at.isNotNull(), struct(*sort_keys)))
        .with_previous("previous_dated", col("dated"))
        .rows()
        .withColumn(
            "previous", when(is_duplicate, previous).otherwise(col("previous_dated"))
        )
        .where(finding.isNotNull())
        .select(
            *receipts.columns,
            finding.alias("finding"),
            previous["orders_id"].alias("previous_orders_id"),
            seconds_between(previous["sold_at"], sold_at).alias("seconds_after"),
        )
    )


def recording_delays(
    spark: SparkSession, source: Source, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Aggregate receipt orders by order month and recorded month to show sales recorded late.

    Orders that should already have a register entry but do not are grouped under 'unrecorded'.
    """
    shop = Shop.open(spark, source)
    due_statuses = (
        settings.ready_status,
        settings.sent_status,
        settings.printed_status,
    )
    recorded_sales = shop.register.select(
        "orders_id",
        "receipts_date_sell",
        format_month("receipts_date_sell").alias("sale_month"),
    )
    orders = (
        shop.orders.where(requires_receipt())
        .select("orders_id", "orders_status", "date_purchased")
        .join(recorded_sales, "orders_id", "left")
        .where(col("sale_month").isNotNull() | col("orders_status").isin(*due_statuses))
        .fillna("unrecorded", ["sale_month"])
    )
    delay_days = datediff(to_date("receipts_date_sell"), to_date("date_purchased"))
    return (
        attach_charge(orders, shop.totals)
        .groupBy(format_month("date_purchased").alias("order_month"), "sale_month")
        .agg(
            count("*").alias("n_orders"),
            null_to_zero(F.sum("charge")).cast(AMOUNT_SUM_TYPE).alias("amount"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def _numbered_receipts(shop: Shop) -> DataFrame:
    return with_series(shop.register, "receipts_nr").select(
        "orders_id", "series", "counter", col("receipts_date_sell").alias("sold_at")
    )


def _daily_totals(
    receipts: DataFrame, shop: Shop, settings: Settings, *aggs: Column
) -> DataFrame:
    """Aggregate dated receipts by series and day: count, counter range, extra `aggs` and totals."""
    return (
        price_orders(receipts.where(col("sold_at").isNotNull()), shop, settings)
        .groupBy("series", to_date("sold_at").alias("sale_day"))
        .agg(
            count("*").alias("n_receipts"),
            F.min("counter").alias("first_counter"),
            F.max("counter").alias("last_counter"),
            *aggs,
            F.sum("total").cast(MONEY_SUM_TYPE).alias("gross"),
            F.sum("tender").cast(MONEY_SUM_TYPE).alias("taken"),
        )
    )
