"""Find connected components of similar sets from candidate buckets, without enumerating all pairs.

A bucket of a million near-duplicates has half a trillion pairs, but a million edges connect it.

1. Each set is verified against one *anchor*: the first set, in a fixed pseudo-random order, among
   those sharing a bucket with it. This connects most of each duplicate group in linear time.
2. Sets are grouped into two pools per anchor tree: those inside the tree, which need not be
   compared with each other, and those outside it. Pools that share a bucket are compared in
   bounded-size blocks, prefiltered by parity sketch, and only edges between trees are emitted.

The second step is exhaustive, so similar sets that share a bucket are always connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.batches import counts_to_offsets
from tillroll.llm.parity import bit_sketches, hamming_distances
from tillroll.llm.spreading import with_group_aggregates
from tillroll.operators.components import connected_components
from tillroll.operators.groups import lookup, salted_lookup
from tillroll.sources.workspace import materialize

# Target number of shingles and approximate maximum number of sets per block.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 512

_SKETCH_BITS_PER_SHINGLE = 8


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to the fraction for its decimal value, e.g. 0.8 to 4/5."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and up to 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def find_similarity_components(
    postings: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Find connected components of sets that share a bucket and meet the Jaccard threshold.

    `postings` maps each set `id` to a bucket `key`. `load_sets` receives a materialized DataFrame
    of the IDs that share a bucket with another ID, and returns one (`id`, `shingles`) row for each.
    The result has one row for each of those IDs, with `component` set to an arbitrary member's ID.
    """
    buckets = materialize(
        with_group_aggregates(
            postings, "key", "id", first=(_min_by_hash, "id"), last=(_max_by_hash, "id")
        )
        .where("first != last")
        .select("key", "id", "first")
    )
    anchors = materialize(
        buckets.groupBy("id").agg(_min_by_hash(col("first")).alias("anchor"))
    )
    sets = materialize(load_sets(anchors.select("id")))
    nodes = _build_anchor_trees(anchors, sets, threshold)
    components = connected_components(
        _find_cross_tree_links(buckets, nodes, sets, threshold)
    )
    return lookup(nodes, components.toDF("tree", "component"), "tree", "left").select(
        "id", coalesce("component", "tree").alias("component")
    )


def _min_by_hash(ids: Column) -> Column:
    return min_by(ids, xxhash64(ids))


def _max_by_hash(ids: Column) -> Column:
    return max_by(ids, xxhash64(ids))


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold from intersection and summed set sizes (columns or numbers)."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _build_anchor_trees(
    anchors: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's `tree` (the root reached through verified anchors) and its `pool`.

    A pool's first field is `load`, the total block capacity that its sets require.
    """
    size = F.size("shingles").cast("long")
    load = least(greatest(size, lit(BLOCK_SHINGLES // BLOCK_SETS)), lit(BLOCK_SHINGLES))
    overlap = array_size(array_intersect("shingles", "anchor_shingles")).cast("long")
    is_linked = _meets_threshold(overlap, size + F.size("anchor_shingles"), threshold)
    # Salt the join to handle skew: an entire group of near-duplicates can share one anchor.
    anchor_edges = anchors.where("id != anchor")
    anchor_sets = salted_lookup(
        anchor_edges, sets.toDF("anchor", "anchor_shingles"), "anchor", "id"
    )
    nodes = materialize(
        anchors.join(sets, "id")
        .join(anchor_sets.drop("anchor"), "id", "left")
        .select(
            "id",
            "anchor",
            load.alias("load"),
            when(is_linked, col("anchor")).otherwise(col("id")).alias("tree"),
        )
    )
    # Pointer jumping halves every path per pass. Anchors sort earlier, so there are no cycles.
    while True:
        ancestors = lookup(
            nodes, nodes.select("id", "tree").toDF("tree", "higher"), "tree"
        )
        if ancestors.where("higher != tree").isEmpty():
            break
        nodes = materialize(ancestors.drop("tree").withColumnRenamed("higher", "tree"))
    pooled = lookup(
        nodes, nodes.select("id", "tree").toDF("anchor", "hub"), "anchor"
    ).withColumn("pool", struct("hub", (col("tree") == col("hub")).alias("inside")))
    with_pool_load = with_group_aggregates(
        materialize(pooled), "pool", "id", total=(F.sum, "load")
    )
    pool = struct(col("total").alias("load"), "pool.hub", "pool.inside")
    return materialize(with_pool_load.select("id", "tree", pool.alias("pool")))


def _find_cross_tree_links(
    buckets: DataFrame, nodes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare all pools that share a bucket, block by block.

    In each pair, `host` is the larger pool and `guest` the smaller. All guests of a host are blocked
    together, so a large pool is not shuffled once for every small pool it is paired with.
    """
    bucket_pools = buckets.join(nodes, "id").select("key", "pool").distinct()
    pool_pairs = materialize(
        bucket_pools.toDF("key", "host")
        .join(bucket_pools.toDF("key", "guest"), "key")
        .where("host > guest OR (host = guest AND NOT host.inside)")
        .select("host", "guest")
        .distinct()
    )
    if pool_pairs.isEmpty():
        return nodes.select("id", "tree").limit(0)

    small_side_loads = materialize(
        pool_pairs.groupBy("host").agg(F.sum("guest.load").alias("load"))
    )
    n_blocks = ceil(col("load") / BLOCK_SHINGLES)
    block = pmod(F.hash("id"), n_blocks).alias("block")
    large_side = nodes.withColumn("load", col("pool.load")).join(
        small_side_loads.select("host"), col("pool") == col("host")
    )
    small_side = nodes.join(
        pool_pairs.join(small_side_loads, "host"), col("pool") == col("guest")
    )

    def build_blocks(members: DataFrame) -> DataFrame:
        block_members = members.select("id", "tree", "host", block).join(sets, "id")
        return block_members.groupBy("host", "block").agg(
            collect_list(struct("tree", "shingles"))
        )

    tiles = (
        build_blocks(small_side)
        .toDF("host", "guest_block", "guests")
        .withColumn("load", col("host.load"))
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .join(
            build_blocks(large_side).toDF("host", "block", "hosts"), ["host", "block"]
        )
        .select("guests", "hosts")
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, threshold), "high long, low long"
    ).distinct()


def _compare_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            link
            for left, right in zip(*batch.columns)
            for link in _find_spanning_links(left.values, right.values, threshold)
        ]
        endpoints = np.array(links, np.int64).reshape(-1, 2)
        yield pa.record_batch(
            {"high": endpoints.max(axis=1), "low": endpoints.min(axis=1)}
        )


def _find_spanning_links(
    left: pa.Array, right: pa.Array, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between two blocks, skipping trees that are already connected."""
    trees, shingles = pa.concat_arrays([left, right]).flatten()
    trees = trees.to_numpy()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    hashes = shingles.flatten().to_numpy().view(np.uint64)
    shingle_sets = np.split(hashes, counts_to_offsets(sizes)[1:-1])
    sketches = bit_sketches(
        hashes, sizes, int(sizes.mean()) * _SKETCH_BITS_PER_SHINGLE // 64 + 1
    )
    components = trees.copy()
    right_rows = slice(len(left), None)
    for i in range(len(left)):
        min_distances = np.maximum(
            hamming_distances(sketches[i], sketches[right_rows]),
            abs(sizes[i] - sizes[right_rows]),
        )
        size_sums = sizes[i] + sizes[right_rows]
        candidates = len(left) + np.flatnonzero(
            _meets_threshold((size_sums - min_distances) // 2, size_sums, threshold)
        )
        while len(candidates := candidates[components[candidates] != components[i]]):
            j, candidates = candidates[0], candidates[1:]
            overlap = len(
                np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
            )
            if _meets_threshold(overlap, sizes[i] + sizes[j], threshold):
                components[components == components[j]] = components[i]
                yield trees[i], trees[j]
