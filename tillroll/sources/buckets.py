"""Read and write Parquet folders bucketed by order ID.

Spark only gets bucketing metadata from a catalog, so each folder is temporarily registered as an
external table while it is written or opened. Dropping that table leaves the files in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(df: DataFrame, folder: str, n_buckets: int) -> None:
    """Write a DataFrame to a new folder, one file per bucket, each sorted by `orders_id`."""
    writer = df.repartition(n_buckets, "orders_id").write
    with _temporary_table(df.sparkSession) as table_name:
        bucketed_writer = writer.bucketBy(n_buckets, "orders_id").sortBy("orders_id")
        bucketed_writer.saveAsTable(table_name, format="parquet", path=folder)


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, n_buckets: int
) -> DataFrame:
    """Read a bucketed folder so joins, aggregations and windows on `orders_id` avoid a shuffle."""
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY (orders_id) SORTED BY (orders_id) INTO {n_buckets:d} BUCKETS"
            f" LOCATION '{location}'"
        )
        return spark.table(table_name).toDF(*schema.names)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillroll_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
