"""Maintain the register of printed receipts, which has one entry per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, substring_index, when

from tillroll.functions.text import fill_template, is_unset
from tillroll.functions.times import parse_time, timestamp_literal
from tillroll.operators.results import is_printed, latest_result
from tillroll.settings import Settings

# Columns set by the first print and never updated by a reprint.
_INSERT_ONLY_COLUMNS = (
    "receipts_language_id",
    "receipts_date_generated",
    "receipts_payment_type",
)
# A machine-issued receipt number: the printer's series and a counter, as in K0002/000071.
_RECEIPT_NUMBER_PATTERN = r"^[^/]+/\d{1,18}\z"


def with_series(df: DataFrame, number_column: str) -> DataFrame:
    """Keep the rows with a machine-issued receipt number and add its `series` and `counter`."""
    return df.where(col(number_column).rlike(_RECEIPT_NUMBER_PATTERN)).withColumns(
        {
            "series": substring_index(number_column, "/", 1),
            "counter": substring_index(number_column, "/", -1).try_cast("long"),
        }
    )


def numbered_prints(results: DataFrame) -> DataFrame:
    """Return the printed results that have both an order ID and a receipt number."""
    return results.where(
        is_printed() & col("orders_id").isNotNull() & (col("nodoc") != "")
    )


def printed_receipts(results: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each known order's latest print, even if it had an error, and its payment method."""
    printed_df = results.where(is_printed()).fillna("", ["nodoc", "date"])
    return latest_result(printed_df, "nodoc", "date").join(
        orders.select("orders_id", "payment_method"), "orders_id"
    )


def register_entries(
    printed_df: DataFrame, register: DataFrame, settings: Settings
) -> DataFrame:
    """Build the register rows to upsert for the given printed receipts.

    The sale date defaults to now if the print date is missing, and is null if it cannot be parsed.
    """
    now = timestamp_literal(settings.now())
    date = col("date")
    existing_entry = col("earlier")

    def preserve_existing(column: str, insert_value: Column) -> Column:
        return (
            when(existing_entry.isNull(), insert_value)
            .otherwise(existing_entry[column])
            .alias(column)
        )

    existing_df = register.select(
        "orders_id", struct(*_INSERT_ONLY_COLUMNS).alias("earlier")
    )
    return printed_df.join(existing_df, "orders_id", "left").select(
        "orders_id",
        preserve_existing("receipts_language_id", lit(settings.language_id)),
        col("nodoc").alias("receipts_nr"),
        when(is_unset(date), now)
        .otherwise(parse_time(date))
        .alias("receipts_date_sell"),
        preserve_existing("receipts_date_generated", now),
        now.alias("receipts_date_modified"),
        preserve_existing("receipts_payment_type", col("payment_method")),
        fill_template(settings.register_comment).alias("receipts_comments"),
    )
