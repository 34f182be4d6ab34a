"""Helpers for columns with arbitrary names and types, such as a shop's custom order fields."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, stack

from tillroll.functions.text import null_to_empty
from tillroll.functions.times import time_text


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots and backticks are literal."""
    return col("`{}`".format(name.replace("`", "``")))


def explode_rows(*rows: Sequence[Column | str]) -> Column:
    """Explode each input row into one output row per tuple of columns."""
    return stack(lit(len(rows)), *chain.from_iterable(rows))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters don't recompute it per reference."""
    return explode(array(expr))


def columns_as_text(df: DataFrame) -> dict[str, Column]:
    """Return every column cast to string, in schema order, with nulls replaced by ''."""
    string_columns = {}
    for name, dtype in df.dtypes:
        column = column_named(name)
        text = (
            time_text(column)
            if dtype.startswith("timestamp")
            else column.cast("string")
        )
        string_columns[name] = null_to_empty(text)
    return string_columns
