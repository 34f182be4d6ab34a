"""Assertion helpers that compare job output with reference SQL or expected rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.by_hand import ReferenceState
from tillroll.definitions import load_sql_definition
from tillroll.sources.schemas import COLUMNS
from tillroll.sources.shop import Shop


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, as {unexpected[:3]}; {len(missing)} missing, as {missing[:3]}"


def assert_matches_definition(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the job's SQL definition run on the same tables."""
    assert_matches_sql(actual, load_sql_definition(name), data_dir)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of `sql` run on the same tables."""
    expected = run_duckdb_query(sql, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(actual, expected.to_pylist())


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the exported Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_state_matches(shop: Shop, expected: ReferenceState) -> None:
    """Assert that the orders, history and receipt register match the reference state."""
    assert_same_rows(shop.orders, expected.orders.values())
    assert_same_rows(shop.history, expected.history)
    assert_same_rows(shop.register, expected.register.values())
