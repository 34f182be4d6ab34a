"""Storage-independent access to the shop's tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import files, schemas

# Session config key for the maximum files per micro-batch. If unset, all pending files are read.
FILES_PER_BATCH_SETTING = "spark.tillroll.filesPerBatch"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an exported table, either a Parquet file or a folder of them."""
    return f"{data_dir}/{table}.parquet"


def read_shop_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table and validate it against its declared schema."""
    path = table_path(data_dir, table)
    stamp = files.get_file_stat(spark, path)
    reader = (
        spark.read.schema(_read_file_schema(spark, path, stamp))
        if stamp
        else spark.read
    )
    return schemas.validate_schema(table, reader.parquet(path))


@lru_cache(maxsize=64)
def _read_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Read a file's schema. Cached until the file changes, as reading a footer runs a Spark job."""
    return spark.read.parquet(path).schema


def stream_shop_table(
    spark: SparkSession, data_dir: str, table: str, paced: bool = True
) -> DataFrame:
    """Read an exported table as a file stream, oldest files first.

    The session's files-per-batch limit applies only when `paced` is true.
    """
    # A stream would read a missing column as nulls, so validate the existing files first.
    read_shop_table(spark, data_dir, table)
    # By default the source ignores a file that is a week older than the newest it has seen.
    reader = spark.readStream.schema(schemas.get_schema_ddl(table)).option(
        "maxFileAge", "36500d"
    )
    if paced and (files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None)):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a folder; a glob also matches a single file.
    return reader.parquet(table_path(data_dir, "{" + table + "}"))


def _table_property(name: str) -> property:
    return property(lambda shop: shop.table(name), doc=f"The {name} table.")


class Shop:
    """The shop's tables, opened lazily and reused so a job sees a consistent file listing."""

    orders = _table_property(schemas.ORDERS)
    products = _table_property(schemas.PRODUCTS)
    totals = _table_property(schemas.TOTALS)
    history = _table_property(schemas.HISTORY)
    register = _table_property(schemas.REGISTER)
    payloads = _table_property(schemas.PAYLOADS)
    results = _table_property(schemas.RESULTS)
    changes = _table_property(schemas.CHANGES)
    requests = _table_property(schemas.REQUESTS)
    closings = _table_property(schemas.CLOSINGS)

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        has: Callable[[str], bool] = lambda _: False,
    ) -> None:
        """`read` opens a table by name; for example, `Shop(spark.table)` reads from a catalog.

        `has` returns whether an optional table is known to exist.
        """
        self.table, self.has = cache(read), has

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Shop:
        """Open a shop from an export folder. An existing `Shop` is returned unchanged."""
        if isinstance(source, Shop):
            return source
        return cls(
            lambda table: read_shop_table(spark, source, table),
            lambda table: files.exists(spark, table_path(source, table)),
        )

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create a shop from DataFrames keyed by table name."""
        return cls(
            lambda table: schemas.validate_schema(table, tables[table]),
            tables.__contains__,
        )

    def with_tables(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables replaced."""
        return Shop(
            lambda table: tables[table] if table in tables else self.table(table),
            lambda table: table in tables or self.has(table),
        )


Source = str | Shop
