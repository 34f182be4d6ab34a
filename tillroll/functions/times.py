"""Helpers for the shop's timezone-naive timestamps.

Spark's `date_format` and `timestampdiff` interpret these in the session time zone, which shifts
values that fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    substring_index,
    to_date,
    when,
)

UNKNOWN_MONTH = "unknown"

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_literal(moment: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(seconds: int) -> Column:
    """Create an interval literal from a number of seconds."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def parse_time(text: Column) -> Column:
    """Parse a timestamp in exactly the yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_text(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(moment.cast("string"), ".", 1)


def format_month(moment: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM, returning 'unknown' for null."""
    month = substring_index(to_date(moment).cast("string"), "-", 2)
    return coalesce(month, lit(UNKNOWN_MONTH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def periods_between(start: Column, end: Column, seconds: int) -> Column:
    """Return the number of periods of length `seconds` from `start` to `end`, rounded down."""
    return floor((end - start).cast("decimal(20,6)") / seconds).cast("long")
