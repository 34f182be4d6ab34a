"""Working folders in the shared location that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillroll.session import is_local
from tillroll.sources import files

logger = logging.getLogger(__name__)

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Generate and log a default output path. The folder is not cleaned up automatically."""
    folder = _new_folder(spark, label)
    logger.info("writing %s to %s", label, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path, deleted when its `scratch_scope` ends or else on application exit."""
    folder = _new_folder(spark, "scratch")
    try:
        yield folder
    finally:
        tracked_folders = _scope_folders.get()
        if tracked_folders is None:
            fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
            fs.deleteOnExit(hadoop_path)
        else:
            tracked_folders.append(folder)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using `spark` if given.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it gives the
    planner accurate size statistics and allows column pruning.
    """
    spark = spark or df.sparkSession
    with scratch_folder(spark) as folder:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that has no file dependencies and that the planner knows is empty."""
    columns = (lit(None).cast(column.dataType).alias(column.name) for column in schema)
    return spark.range(0).select(*columns).limit(0)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they don't accumulate in long runs."""
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def _new_folder(spark: SparkSession, label: str) -> str:
    return f"{get_shared_folder(spark)}/tillroll/{label}-{uuid4().hex}"
