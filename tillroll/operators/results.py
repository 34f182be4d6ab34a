"""Derive order statuses from printer results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillroll.functions.money import null_to_zero
from tillroll.functions.text import fill_template
from tillroll.settings import PRINTER_DONE, Settings

# Results are ordered by arrival because printer clocks are unreliable.
ARRIVAL_KEY = ("payload_id", "pos")
ARRIVAL_KEY_TYPE = "struct<payload_id: bigint, pos: int>"


def is_error() -> Column:
    """Return whether a result reports an error. A missing code gives null, which filters drop."""
    return col("errorcode") != 0


def is_printed() -> Column:
    """Return whether a receipt was printed, with or without an error."""
    return col("status") == PRINTER_DONE


def is_success() -> Column:
    """Return whether a receipt was printed without an error."""
    return is_printed() & (null_to_zero("errorcode") == 0)


def is_terminal() -> Column:
    """Return whether a result ends a print attempt. Other results are progress updates."""
    return is_error() | is_printed()


def classify_results(results: DataFrame, settings: Settings) -> DataFrame:
    """Filter to terminal results and add the `new_status` and history `comment` for each.

    An error keeps the order in the sent status rather than ready, to avoid a reprint loop.
    Missing numbers default to 0 and missing strings to ''.
    """
    status = when(is_error(), settings.sent_status).otherwise(settings.printed_status)
    comment = when(is_error(), fill_template(settings.error_comment)).otherwise(
        fill_template(settings.printed_comment)
    )
    return (
        results.where(is_terminal())
        .fillna(0, ["orders_id", "status", "errorcode"])
        .withColumns({"new_status": status, "comment": comment})
    )


def latest_result(results: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each order's latest result, with its `payload_id` and `pos`."""
    latest = F.max(struct(*ARRIVAL_KEY, *columns))
    return (
        results.groupBy("orders_id")
        .agg(latest.alias("last"))
        .select("orders_id", "last.*")
    )


def last_reports(results: DataFrame) -> DataFrame:
    """Return the `last_error` and `last_print` arrival keys per order with a terminal result."""
    arrival_key = struct(*ARRIVAL_KEY)
    return (
        results.where(is_terminal())
        .fillna(0, ["orders_id"])
        .groupBy("orders_id")
        .agg(
            F.max(when(is_error(), arrival_key)).alias("last_error"),
            F.max(when(is_printed(), arrival_key)).alias("last_print"),
        )
    )


def status_outcomes(results: DataFrame, settings: Settings) -> DataFrame:
    """Return each order's final `new_status`. A later error overrides an earlier print."""
    return latest_result(classify_results(results, settings), "new_status")
