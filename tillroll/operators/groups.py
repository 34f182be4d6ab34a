"""Skew-aware joins and window functions.

An order that loops between the shop and the printer can account for a third of the status log,
and a plain window or shuffle join would send all of those rows to one task. `Groups` detects such
hot keys by sampling and processes their rows separately:

* joins broadcast only the lookup rows that match the hot keys;
* windows range-partition the rows into consecutive slices, process each slice in its own task,
  and use one summary row per slice to carry state across slice boundaries.

All other keys use the regular plan, which is the only plan if there are no hot keys. Sampling only
chooses between two exact plans, so it never affects the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillroll.functions.money import null_to_zero
from tillroll.sources.workspace import materialize

# Session config key and default for the row count at which a key is considered hot.
HOT_ROWS_SETTING = "spark.tillroll.hotKeyRows"
HOT_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SLICES_PER_PARTITION = 4
_SLICE = "_slice"
_CARRY = "_carry"
_SALT = "_salt"


@dataclass(frozen=True)
class Groups:
    """Rows grouped by one key column. Chain transformations, then call `rows` or `summarize`."""

    key: str
    regular: DataFrame
    hot: DataFrame | None = None
    hot_keys: tuple = ()
    n_slices: int = 0
    order: tuple[str, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Groups:
        """Group rows by a key column, dropping rows with a null key.

        Runs one job to sample the key column, so `rows` should be a scan or materialized.
        """
        rows = rows.where(col(key).isNotNull())
        if not (hot_key_sizes := estimate_hot_key_sizes(rows, key)):
            return cls(key, rows)
        hot_threshold, n_partitions = _skew_limits(rows)
        n_tasks = min(
            n_partitions, math.ceil(sum(hot_key_sizes.values()) / hot_threshold)
        )
        is_hot = col(key).isin(*hot_key_sizes)
        return cls(
            key,
            regular=rows.where(~is_hot),
            hot=rows.where(is_hot),
            hot_keys=tuple(hot_key_sizes),
            n_slices=n_tasks * _SLICES_PER_PARTITION,
        )

    def rows(self) -> DataFrame:
        """Return the rows of all groups as one DataFrame."""
        if self.hot is None:
            return self.regular
        return self.regular.unionByName(self.hot.drop(_SLICE))

    def summarize(
        self, extra_keys: Sequence[Column | str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by the key and `extra_keys`. Regular groups reuse their partitioning."""
        regular = self.regular.groupBy(self.key, *extra_keys).agg(*aggregates)
        if self.hot is None:
            return regular
        return regular.unionByName(
            self.hot.groupBy(self.key, *extra_keys).agg(*aggregates)
        )

    def where(self, condition: Column) -> Groups:
        """Filter rows by a condition."""
        return self.transform(lambda rows: rows.where(condition))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply a row-wise transformation that preserves the key."""
        hot = None if self.hot is None else func(self.hot)
        return replace(self, regular=func(self.regular), hot=hot)

    def lookup(self, lookup_df: DataFrame, how: str = "inner") -> Groups:
        """Join a lookup table with at most one row per key; `how` is inner, left or left_semi."""
        joined = replace(self, regular=self.regular.join(lookup_df, self.key, how))
        if self.hot is None:
            return joined
        hot_lookup = lookup_df.where(col(self.key).isin(*self.hot_keys))
        return replace(joined, hot=self.hot.join(broadcast(hot_lookup), self.key, how))

    def with_aggregate(self, name: str, aggregate: Column) -> Groups:
        """Add a group-level aggregate to each row."""
        return self.with_aggregates(**{name: aggregate})

    def with_aggregates(self, **aggregates: Column) -> Groups:
        """Add several named group-level aggregates to each row in one pass."""
        group_window = Window.partitionBy(self.key)
        windowed = {
            name: aggregate.over(group_window) for name, aggregate in aggregates.items()
        }
        result = replace(self, regular=self.regular.withColumns(windowed))
        if self.hot is None:
            return result
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        hot_aggregates = self.hot.groupBy(self.key).agg(*agg_exprs)
        return replace(result, hot=self.hot.join(broadcast(hot_aggregates), self.key))

    def ordered_by(self, *columns: str) -> Groups:
        """Set the sort order (ascending, nulls first) within groups for the window methods."""
        if self.hot is None:
            return replace(self, order=columns)
        # Break ties by input partition ID so that large runs of equal rows are also split. Range
        # boundaries are sampled, so materialize the slices before they are read twice.
        sliced = (
            self.hot.withColumn(_SLICE, spark_partition_id())
            .repartitionByRange(self.n_slices, self.key, *columns, _SLICE)
            .withColumn(_SLICE, spark_partition_id())
        )
        return replace(self, order=columns, hot=materialize(sliced))

    def numbered(self, name: str) -> Groups:
        """Add a 1-based row number within each group."""
        return self._windowed(
            name,
            within=lambda window: row_number().over(window).cast("long"),
            summary=count("*"),
            carry=lambda window: F.sum(_CARRY).over(_preceding_window(window)),
            combine=lambda local, offset: local + null_to_zero(offset),
        )

    def with_running_count(self, name: str, condition: Column) -> Groups:
        """Add a running count of rows matching a condition, including ties with the current row."""
        return self._windowed(
            name,
            within=count_if(condition).over,
            summary=count_if(condition),
            carry=lambda window: F.sum(_CARRY).over(_preceding_window(window)),
            combine=lambda local, offset: local + null_to_zero(offset),
        )

    def with_running_max(self, name: str, value: Column) -> Groups:
        """Add a running maximum, including ties with the current row."""
        return self._windowed(
            name,
            within=F.max(value).over,
            summary=F.max(value),
            carry=lambda window: F.max(_CARRY).over(_preceding_window(window)),
            combine=greatest,
        )

    def with_previous(self, name: str, value: Column) -> Groups:
        """Add the previous row's value, null for the first. Tied rows must have equal values."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> Groups:
        """Add the next row's value, null for the last. Tied rows must have equal values."""
        return self._with_neighbour(name, value, lead, min_by)

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        shift: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> Groups:
        # Wrap in a struct to distinguish a null value from a missing neighbour in the slice.
        wrapped = struct(value.alias("value"))
        return self._windowed(
            name,
            within=shift(wrapped).over,
            summary=boundary_agg(wrapped, struct(*self.order)),
            carry=shift(col(_CARRY)).over,
            combine=lambda local, carried: coalesce(local, carried)["value"],
        )

    def _windowed(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        carry: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Groups:
        """Add `combine(within, carry)`, where `carry` is a window over the per-slice `summary`."""
        group_window = Window.partitionBy(self.key).orderBy(*self.order)
        regular = self.regular.withColumn(
            name, combine(within(group_window), lit(None))
        )
        if self.hot is None:
            return replace(self, regular=regular)
        # One row per hot key and slice: fewer than n_slices + len(hot_keys) rows in total.
        slice_state = (
            self.hot.groupBy(self.key, _SLICE)
            .agg(summary.alias(_CARRY))
            .withColumn(_CARRY, carry(Window.partitionBy(self.key).orderBy(_SLICE)))
        )
        slice_window = Window.partitionBy(self.key, _SLICE).orderBy(*self.order)
        hot = (
            self.hot.withColumn(name, within(slice_window))
            .join(broadcast(slice_state), [self.key, _SLICE])
            .withColumn(name, combine(col(name), col(_CARRY)))
            .drop(_CARRY)
        )
        return replace(self, regular=regular, hot=hot)


def estimate_hot_key_sizes(rows: DataFrame, key: str) -> dict:
    """Estimate the row count of each hot key, including null, from a sample.

    Returns at most one key per shuffle partition: any other is smaller than an average partition.
    """
    hot_threshold, n_partitions = _skew_limits(rows)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    return dict(
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((count("*") / fraction).alias("_size"))
        .where(col("_size") >= hot_threshold)
        .orderBy(desc("_size"))
        .take(n_partitions)
    )


def lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows with a non-null key to a lookup table with one row per key, handling skew."""
    return Groups.of(rows, key).lookup(lookup_df, how).rows()


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Run an inner `lookup` without sampling or broadcasting, for wide rows and inner loops.

    Rows are salted by a hash of `salt_by`, and each lookup row is replicated once for each salt
    that occurs with its key. `rows` is read twice.
    """
    salted = rows.withColumn(_SALT, pmod(xxhash64(salt_by), lit(_skew_limits(rows)[1])))
    salts = salted.groupBy(key).agg(collect_set(_SALT).alias(_SALT))
    replicated = lookup_df.join(salts, key).withColumn(_SALT, explode(_SALT))
    return salted.join(replicated, [key, _SALT]).drop(_SALT)


def _skew_limits(rows: DataFrame) -> tuple[int, int]:
    """Return the hot-key row threshold and the number of shuffle partitions."""
    conf = rows.sparkSession.conf
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return int(conf.get(HOT_ROWS_SETTING, str(HOT_ROWS))), n_partitions


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
