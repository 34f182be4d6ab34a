"""Process a backlog in bounded steps by range-partitioning its IDs.

Limiting the number of files per micro-batch does not work for a feed that must be applied in
order, because a file's modification time says nothing about the IDs it contains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.operators.ranges import range_boundaries, range_index
from tillroll.sources.store import Version
from tillroll.sources.workspace import materialize, scratch_folder

# Default maximum number of IDs processed per published version.
MAX_IDS_PER_STEP = 5_000_000

# Range boundaries are approximate quantiles, so a range can be 20% larger than average. The
# quantiles are doubles, so rounding can also shift a boundary for IDs above 2**53.
_HEADROOM_FACTOR = 1.25


def in_steps(
    id_column: str,
    step_ids: int,
    unseen: Callable[[Version, DataFrame], DataFrame],
    state: Version,
    rows: DataFrame,
) -> Iterator[DataFrame]:
    """Yield the rows in one or more ascending ranges of at most `step_ids` distinct IDs.

    A backlog is scanned twice, first for its IDs and then in full, and written partitioned by step
    so each step reads only its own files. After a restart, the rows still `unseen` are split again.
    """
    if step_ids < 1:
        raise ValueError("a step has to hold at least one ID")
    if rows.count() <= step_ids:
        yield rows
        return
    backlog = unseen(state, rows)
    ids = materialize(backlog.select(id_column).distinct(), state.spark)
    n_ids, max_id = ids.agg(count("*"), F.max(id_column)).first()
    n_steps = math.ceil(_HEADROOM_FACTOR * n_ids / step_ids) if n_ids > step_ids else 1
    boundaries = [
        bound for bound in range_boundaries(ids, id_column, n_steps) if bound < max_id
    ]
    with_step = backlog.withColumn("_step", range_index(col(id_column), boundaries))
    with scratch_folder(state.spark) as staging_dir:
        with_step.hint("rebalance", "_step").write.partitionBy("_step").parquet(
            staging_dir
        )
    staged = state.spark.read.schema(with_step.schema).parquet(staging_dir)
    for step in range(len(boundaries) + 1):
        yield staged.where(col("_step") == step).drop("_step")
