"""Versioned Parquet tables with atomic multi-table commits.

Files are immutable. A batch writes new folders under `tables/`, then publishes a manifest
under `versions/` that lists the folders of every table. Readers use the latest manifest, so
uncommitted files from an interrupted batch are never read.

A table is a base folder plus increments, which hold appended rows, upserted rows, or replacement
rows for entire orders. A batch therefore writes only changed data, regardless of table size.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.sources.buckets import read_bucketed, write_bucketed
from tillroll.sources.schemas import SchemaError
from tillroll.sources.shop import Shop
from tillroll.sources.workspace import create_empty_df, new_output_folder

# Compact a table's newest increments once it has this many, to keep read plans simple.
MAX_INCREMENTS = 16

_MANIFEST = "manifest.json"
_MAX_PUBLISH_ATTEMPTS = 10

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class Replace:
    """Replace the entire table with `rows`."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or update `rows` by `key`, which must be unique and non-null."""

    rows: DataFrame
    key: Sequence[str] = ("orders_id",)


@dataclass(frozen=True)
class Overwrite:
    """Replace all rows of the given orders with `rows`, which may be empty.

    `orders` has a single column of order IDs. A null ID matches rows that have no order.
    """

    rows: DataFrame
    orders: DataFrame


@dataclass(frozen=True)
class ReplaceBucketed:
    """Replace the table with `rows` bucketed by order, plus an optional `apart` increment."""

    rows: DataFrame
    n_buckets: int
    apart: Overwrite | None = None


Change = Replace | Append | Upsert | Overwrite | ReplaceBucketed


class PublishConflict(RuntimeError):
    """A concurrent writer published first. None of this batch's changes are visible; retry it."""


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry. Without a key, its increments are append-only."""

    schema: dict
    base: str
    # Maps each increment folder to the number of batches it contains, oldest first.
    increments: Mapping[str, int] = field(default_factory=dict)
    key: Sequence[str] = ()
    # Whether increments overwrite entire orders. If so, each has a sibling folder of order IDs.
    overwrites: bool = False
    # Number of buckets in the base, or 0 if it is not bucketed.
    n_buckets: int = 0

    @property
    def folders(self) -> list[str]:
        """All folders needed to read the table."""
        order_id_paths = (
            map(_order_ids_path, self.increments) if self.overwrites else ()
        )
        return [self.base, *self.increments, *order_id_paths]

    def scan(self, spark: SparkSession, *folders: str) -> DataFrame:
        """Read the given Parquet folders with the table's schema."""
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(*folders)

    def read_base(self, spark: SparkSession) -> DataFrame:
        """Read the base data without applying increments."""
        if not self.n_buckets:
            return self.scan(spark, self.base)
        return read_bucketed(
            spark, self.base, StructType.fromJson(self.schema), self.n_buckets
        )

    def overwritten(self, spark: SparkSession, *folders: str) -> DataFrame:
        """Return the order IDs overwritten by the given increments (all by default).

        An ID appears once per increment that overwrites it.
        """
        order_id_paths = map(_order_ids_path, folders or self.increments)
        return spark.read.schema("orders_id bigint").parquet(*order_id_paths)

    def net_increment(self, spark: SparkSession) -> DataFrame:
        """Merge all increments, keeping the latest rows per key if the table has one."""

        def union_increments(
            reader: Callable[[SparkSession, str], DataFrame],
        ) -> DataFrame:
            increment_dfs = (
                reader(spark, folder).withColumn("_layer", lit(layer))
                for layer, folder in enumerate(self.increments)
            )
            return reduce(DataFrame.unionByName, increment_dfs)

        if not self.key or len(self.increments) == 1:
            return self.scan(spark, *self.increments)
        if self.overwrites:
            latest_layer_df = (
                union_increments(self.overwritten)
                .groupBy("orders_id")
                .agg(F.max("_layer"))
            )
            is_latest = _order_id_join_condition() & (col("_layer") == col("_newest"))
            rows = union_increments(self.scan).join(
                latest_layer_df.toDF("_listed", "_newest"), is_latest, "semi"
            )
            return rows.drop("_layer")
        latest_first_window = Window.partitionBy(*self.key).orderBy(desc("_layer"))
        return (
            union_increments(self.scan)
            .withColumn("_layer", row_number().over(latest_first_window))
            .where(col("_layer") == 1)
            .drop("_layer")
        )

    def folded(self, spark: SparkSession, folder: str) -> TableFiles:
        """Compact the newest increments into `folder` and return the updated manifest entry.

        An older increment is included only once the newer ones contain at least as many batches,
        which limits write amplification in long-running streams.
        """
        remaining = dict(self.increments)
        to_compact = [remaining.popitem(), remaining.popitem()]
        while remaining and next(reversed(remaining.values())) <= sum(
            size for _, size in to_compact
        ):
            to_compact.append(remaining.popitem())
        merged = replace(self, increments=dict(reversed(to_compact)))
        merged.net_increment(spark).hint("rebalance").write.parquet(folder)
        if self.overwrites:
            merged.overwritten(spark).distinct().write.parquet(_order_ids_path(folder))
        return replace(
            self, increments={**remaining, folder: sum(merged.increments.values())}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with all increments applied."""
        if not self.increments:
            return self.read_base(spark)
        base_df = self.scan(spark, self.base)
        if self.overwrites:
            base_df = base_df.join(
                self.overwritten(spark).toDF("_listed"),
                _order_id_join_condition(),
                "left_anti",
            )
        elif self.key:
            base_df = base_df.join(
                self.scan(spark, *self.increments), list(self.key), "left_anti"
            )
        return self.net_increment(spark).unionByName(base_df)


@dataclass(frozen=True)
class Version:
    """A published snapshot of all tables. It remains readable after later commits."""

    spark: SparkSession
    number: int = 0
    action: str = "create"
    batch_id: str = ""
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    # Maps each table to the folder of rows that this version appended or upserted.
    written: Mapping[str, str] = field(default_factory=dict)
    # Last committed sequence number per writer, used to make writes idempotent.
    progress: Mapping[str, int] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        """Read a table as of this version."""
        if table not in self:
            raise LookupError(
                f"version {self.number} of the store has no table {table}"
            )
        return self.tables[table].read(self.spark)

    def read_or_empty(self, table: str, schema_ddl: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema_ddl` if it doesn't exist."""
        if table in self:
            return self.read(table)
        return create_empty_df(self.spark, StructType.fromDDL(schema_ddl))

    def read_written(self, table: str) -> DataFrame:
        """Read only the rows that this version appended to or upserted into a table."""
        return self.tables[table].scan(self.spark, self.written[table])

    def not_yet_in(self, table: str, rows: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose key is not in the table, or all rows if the table doesn't exist.

        Keys are mostly increasing, so the scan skips keys below the minimum key in `rows`.
        """
        if table not in self:
            return rows
        recent_df = self.read(table).where(
            col(key[0]) >= rows.select(F.min(key[0])).scalar()
        )
        return rows.join(recent_df, list(key), "left_anti")

    def extended(self, table: str, rows: DataFrame) -> DataFrame:
        """Return the union of the table and `rows`, or just `rows` if the table doesn't exist."""
        return rows.unionByName(self.read(table)) if table in self else rows

    def shop(self, fallback: Shop | None = None) -> Shop:
        """Expose this version as a `Shop` source, reading missing tables from `fallback`."""
        if fallback is None:
            return Shop(self.read, self.__contains__)
        return Shop(
            lambda table: self.read(table) if table in self else fallback.table(table),
            lambda table: table in self or fallback.has(table),
        )

    def has_reached(self, writer: str, sequence_number: int) -> bool:
        """Return whether the writer has published this sequence number or a later one."""
        return writer in self.progress and self.progress[writer] >= sequence_number


class Store:
    """A folder of versioned tables. `root` defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_output_folder(spark, "state"))

    def latest(self) -> Version:
        """Return the latest published version, or the empty version 0 if there is none.

        Uses exponential search to avoid a directory listing.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(
                self.spark, f"{self.version_folder(number)}/{_MANIFEST}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.version(bisect_left(range(1, upper_bound), True, key=is_missing))

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        if number == 0:
            return Version(self.spark)
        manifest = json.loads(
            files.read_text(self.spark, f"{self.version_folder(number)}/{_MANIFEST}")
        )
        tables = {
            name: TableFiles(**entry) for name, entry in manifest.pop("tables").items()
        }
        return Version(self.spark, number, tables=tables, **manifest)

    def version_folder(self, number: int) -> str:
        """Return a version's manifest folder. Versions are numbered consecutively from 1."""
        return f"{self.root}/versions/{number:012d}"

    def begin(self, action: str) -> Batch:
        """Start a batch on top of the latest version."""
        return Batch(self, action)

    def retrying(self, transaction: Callable[[], Outcome]) -> Outcome:
        """Run a callable that begins and publishes a batch, retrying on `PublishConflict`."""
        for _ in range(_MAX_PUBLISH_ATTEMPTS):
            with suppress(PublishConflict):
                return transaction()
        raise PublishConflict(f"other writers to {self.root} leave this one no turn")

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List folders not referenced by the last `keep_versions` versions, to archive or delete.

        These hold superseded data or orphaned files from interrupted batches. A batch that can
        still be published has a number above the latest version, so its folders are never listed.
        """
        latest_number = self.latest().number
        referenced = {
            folder
            for number in range(latest_number, 0, -1)[: max(keep_versions, 1)]
            for table in self.version(number).tables.values()
            for folder in table.folders
        }
        return [
            folder
            for folder in files.glob_paths(self.spark, f"{self.root}/tables/*/[0-9]*-*")
            if folder not in referenced
            and int(folder.rsplit("/", 1)[1].split("-")[0]) <= latest_number
        ]


class Batch:
    """A transaction on the `base` version. Its changes are not visible until published."""

    def __init__(self, store: Store, action: str) -> None:
        self.base = store.latest()
        self.number = self.base.number + 1
        self._store = store
        self._action = action
        self._id = uuid4().hex
        self._tables = dict(self.base.tables)
        self._changed: set[str] = set()
        self._written: dict[str, str] = {}

    def attach(self, table: str, path: str, schema: StructType) -> Batch:
        """Register Parquet files as a table without copying them. The files must not change."""
        self._tables[table] = TableFiles(
            schema.jsonValue(), files.qualify_path(self._store.spark, path)
        )
        return self

    def write(self, changes: Mapping[str, Change]) -> Batch:
        """Write changes to several tables as concurrent Spark jobs."""
        if already_changed := self._changed & changes.keys():
            raise ValueError(
                f"this batch has already changed {', '.join(sorted(already_changed))}"
            )
        self._changed |= changes.keys()
        spark = self._store.spark
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(self._write_table), table, change
                )
                for table, change in changes.items()
            ]
        for future in futures:
            future.result()
        return self

    def publish(self, progress: Mapping[str, int] | None = None) -> Version:
        """Atomically commit all written changes as the next version after `base`."""
        store, spark = self._store, self._store.spark
        manifest = {
            "action": self._action,
            "batch_id": self._id,
            "tables": {name: asdict(entry) for name, entry in self._tables.items()},
            "written": self._written,
            "progress": {**self.base.progress, **(progress or {})},
        }
        staging_folder = f"{store.root}/versions/_{self._id}"
        files.write_text(spark, f"{staging_folder}/{_MANIFEST}", json.dumps(manifest))
        # A folder rename never overwrites existing content, so when writers race, only one
        # finds its own manifest at the destination.
        if files.rename(spark, staging_folder, store.version_folder(self.number)):
            published = store.version(self.number)
            if published.batch_id == self._id:
                return published
        raise PublishConflict(f"version {self.number} of {store.root} is taken")

    def _write_table(self, table: str, change: Change) -> None:
        folder = f"{self._store.root}/tables/{table}/{self.number:012d}-{self._id}"
        schema = change.rows.schema.jsonValue()
        if isinstance(change, ReplaceBucketed):
            write_bucketed(change.rows, folder, change.n_buckets)
            self._tables[table] = TableFiles(schema, folder, n_buckets=change.n_buckets)
            if change.apart:
                self._write_increment(table, change.apart, f"{folder}-apart")
        elif table not in self._tables or isinstance(change, Replace):
            change.rows.write.parquet(folder)
            self._tables[table] = TableFiles(schema, folder)
        else:
            self._write_increment(table, change, folder)
        if not isinstance(change, Replace | ReplaceBucketed):
            self._written[table] = folder

    def _write_increment(self, table: str, change: Change, folder: str) -> None:
        entry = self._tables[table]
        overwrites = isinstance(change, Overwrite)
        key = (
            list(change.key)
            if isinstance(change, Upsert)
            else ["orders_id"] * overwrites
        )
        _validate_increment(table, entry, change.rows, key, overwrites)
        if len(entry.increments) >= MAX_INCREMENTS:
            entry = entry.folded(self._store.spark, f"{folder}-folded")
        change.rows.write.parquet(folder)
        if overwrites:
            change.orders.toDF("orders_id").write.parquet(_order_ids_path(folder))
        self._tables[table] = replace(
            entry,
            increments={**entry.increments, folder: 1},
            key=key,
            overwrites=overwrites,
        )


def _order_ids_path(increment: str) -> str:
    return f"{increment}-orders"


def _order_id_join_condition() -> Column:
    return col("orders_id").eqNullSafe(col("_listed"))


def _validate_increment(
    table: str, entry: TableFiles, rows: DataFrame, key: list[str], overwrites: bool
) -> None:
    expected_dtypes = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(entry.schema)
    }
    if dict(rows.dtypes) != expected_dtypes:
        raise SchemaError(
            f"{table} has columns {expected_dtypes}, not {dict(rows.dtypes)}"
        )
    if entry.increments and list(entry.key) != key:
        raise ValueError(f"{table} is kept by key {list(entry.key)}, not {key}")
    if entry.increments and entry.overwrites != overwrites:
        raise ValueError(f"{table} cannot take both single rows and whole orders")
