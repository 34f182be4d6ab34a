"""Skew-resistant aggregations and joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Maximum number of IDs to broadcast: about 50 MB as a hash table.
BROADCAST_IDS = 2_000_000

_SALT = "_salt"


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **aggregations: tuple[Callable[[Column], Column], str],
) -> DataFrame:
    """Add per-key aggregates, specified as `name=(aggregate, column)`, to every row.

    Unlike a plain window, this avoids shuffling all of a key's rows to one partition. Rows are
    salted by `salt_by` and only one partial result per salt is merged, so each aggregate must be
    able to merge its own results, as min, max and sum can. `rows` is read twice. Rows with null
    keys are dropped.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(_SALT, pmod(xxhash64(salt_by), lit(n_salts)))
    partials = salted.groupBy(key, _SALT).agg(
        *(
            aggregate(col(column)).alias(name)
            for name, (aggregate, column) in aggregations.items()
        )
    )
    key_window = Window.partitionBy(key)
    combined = partials.withColumns(
        {
            name: aggregate(col(name)).over(key_window)
            for name, (aggregate, _) in aggregations.items()
        }
    )
    return salted.join(combined, [key, _SALT]).drop(_SALT)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialized ID table and broadcast it if small, so joins avoid shuffling text."""
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def anti_join(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in `excluded_keys`, a materialized one-column table."""
    name = f"unwanted_{uuid4().hex}"
    return rows.join(
        broadcast_if_small(excluded_keys.toDF(name)), key == col(name), "left_anti"
    )


def uncoalesced(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition small but compute-heavy data so that AQE does not coalesce it into few tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def sum_batch_arrays(
    rows: DataFrame,
    batch_to_array: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum one array per batch element-wise, first within each partition and then via a shuffle.

    Only the final sum is collected to the driver, regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_array, filter(len, batches)), np.zeros(shape))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"entry": indices, "part": total.ravel()[indices]})

    partials = rows.mapInArrow(sum_partition, "entry long, part double")
    sums = partials.groupBy("entry").agg(F.sum("part")).toArrow()
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
