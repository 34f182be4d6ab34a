"""Connected components of IDs linked directly or transitively by shared values.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never exceeds that of the input, and the number
of iterations is polylogarithmic in the component size. Between iterations each task also contracts
its local edges, which immediately resolves the common case of short chains of nearby IDs.

An edge (link) is a row (`high`, `low`) with high > low.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, when

from tillroll.functions.columns import explode_rows
from tillroll.operators.groups import Groups, lookup, salted_lookup
from tillroll.sources.workspace import materialize

# Number of Arrow batches contracted at a time. Bounds task memory regardless of partition size.
_BATCHES_PER_CHUNK = 200


def group_by_shared_values(
    member_values: DataFrame, with_loners: bool = True
) -> DataFrame:
    """Group `member` IDs that share a `value`, directly or transitively.

    Returns one row per member with `group_id` (the group's smallest member), `n_members` and
    `n_values`. Isolated members are included if `with_loners` is set. Rows with a null are ignored.
    """
    pairs = materialize(member_values.select("member", "value").dropna().distinct())
    # Link each member to the smallest one sharing its value to avoid generating all pairwise edges.
    with_first = (
        Groups.of(pairs, "value").with_aggregate("first_holder", F.min("member")).rows()
    )
    is_first = col("member") == col("first_holder")
    star_edges = connected_components(
        with_first.where(~is_first).select("member", "first_holder")
    )
    roots = star_edges.union(star_edges.select("low", "low").distinct()).toDF(
        "member", "root"
    )
    members = materialize(
        with_first.groupBy("member")
        .agg(count_if(is_first).alias("n_values"))
        .join(roots, "member", "left" if with_loners else "inner")
        .select("member", coalesce("root", "member").alias("group_id"), "n_values")
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("n_members"), F.sum("n_values").alias("n_values")
    )
    return lookup(members.drop("n_values"), group_stats, "group_id").select(
        "member", "group_id", "n_members", "n_values"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to its root, the smallest ID in its component."""
    links = _contract_local_components(materialize(links.toDF("high", "low")))
    while not _has_converged(links):
        links = _contract_local_components(_small_star(_large_star(links)))
    return links


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.select(
        explode_rows(("high", "low"), ("low", "high")).alias("node", "neighbour")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = _symmetrize_edges(links).groupBy("node")
    degrees = nodes.agg(
        count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return degrees.where("degree > 1 AND smallest < node").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _with_min_neighbour(_symmetrize_edges(links), "node", "neighbour")
    new_edges = adjacency.where("neighbour > node").select(
        "neighbour", least("node", "smallest")
    )
    return materialize(new_edges.toDF("high", "low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    adjacency = _with_min_neighbour(links, "high", "low")
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return materialize(
        adjacency.select(new_high, "smallest").toDF("high", "low").distinct()
    )


def _with_min_neighbour(
    links: DataFrame, node_column: str, neighbour_column: str
) -> DataFrame:
    """Add each node's `smallest` neighbour, salting the join to avoid skew on high-degree nodes."""
    min_neighbours = links.groupBy(node_column).agg(
        F.min(neighbour_column).alias("smallest")
    )
    return salted_lookup(links, min_neighbours, node_column, neighbour_column)


def _contract_local_components(links: DataFrame) -> DataFrame:
    """Replace the edges in each range partition with edges to the smallest locally reachable ID."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([chunk["high"].to_numpy(), chunk["low"].to_numpy()])
        ids, positions = np.unique(endpoints, return_inverse=True)
        left, right = np.split(positions, 2)
        root = np.arange(len(ids))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        is_non_root = ids != ids[root]
        return pa.record_batch(
            {"high": ids[is_non_root], "low": ids[root[is_non_root]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            yield contract_chunk(pa.Table.from_batches(chunk))

    partitioned = links.repartitionByRange("high", "low")
    return materialize(
        partitioned.mapInArrow(contract_partition, "high long, low long")
    )
