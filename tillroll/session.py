"""SparkSession setup for running the jobs directly. The jobs also accept any other session."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One batch overflows the default codegen cache, which would force every batch to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local-mode tasks are small, so memory allocation dominates their runtime with Spark's defaults.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=256m"
    ),
}


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode, which runs all tasks in one process."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def byte_setting(spark: SparkSession, key: str, default: int) -> int:
    """Read a size such as '64m' from the session config and return it in bytes."""
    return _parse_bytes(spark.conf.get(key, str(default)))


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset session config keys for the duration of the `with` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without `master`, spark-submit sets the master and resources."""
    builder = SparkSession.builder.appName("tillroll").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if is_local(master) else {}
        )
    return builder.config(map=dict(options or {})).getOrCreate()
