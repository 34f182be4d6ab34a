"""Read corpus tables, stored as `<name>.parquet` in one folder, and materialize pipeline steps."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tillroll.functions.columns import column_named
from tillroll.session import session_defaults
from tillroll.sources import files
from tillroll.sources.workspace import scratch_folder, scratch_scope

# Parquet writers start a new row group at about this size.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20
# Spark otherwise keeps a finished query's shuffle files until its plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark's defaults suit numeric data but use a lot of off-heap memory on text: each Arrow batch
# is held in several copies, and each vectored read thread keeps a buffer as large as the largest
# column chunk it has read.
TEXT_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def tune_for_texts(spark: SparkSession) -> None:
    """Apply TEXT_DEFAULTS for the rest of the session, without overriding explicit settings.

    Jobs call this because their results are evaluated lazily after they return. Operators do not.
    """
    for key, value in TEXT_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning a single file that would otherwise go to one task."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    _, size = files.get_file_stat(spark, path) or (None, 0)
    n_partitions = min(
        size // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if n_partitions < 2 or size > _ROW_GROUP_BYTES:
        return df
    return df.repartition(n_partitions, column_named(df.columns[0]))


def select_texts_with_ids(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select `id` and `text`, dropping null IDs. The `version` hash distinguishes an ID's texts."""
    text = column_named(text_column)
    return docs.select(
        column_named(id_column).cast("long").alias("id"),
        xxhash64(text).alias("version"),
        text.alias("text"),
    ).where("id IS NOT NULL")


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], output_folder: str | None = None
) -> DataFrame:
    """Materialize a step's result, to scratch by default, and delete its intermediate files."""
    target = nullcontext(output_folder) if output_folder else scratch_folder(spark)
    with target as folder, scratch_scope(spark), session_defaults(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        df = step()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
