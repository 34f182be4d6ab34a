"""Near-duplicate detection for embeddings using a product-quantized inverted index (IVF-PQ).

Each distinct vector is encoded in its nearest inverted list and probes a few of the nearest lists.
PQ distances select the candidates, which are then verified by exact cosine similarity. Candidate
pruning allows for each vector's quantization error, so quantization causes no false negatives.
Links can only be missed in unprobed lists, and the probe count is calibrated to the target recall.

Neighboring lists are grouped into shards, and a vector is shuffled once to each shard it probes,
regardless of how many lists it probes there. Each list is searched in tiles of bounded size. Tiles
return link counts and a spanning forest instead of all pairs, so large clusters of near duplicates
still produce balanced tasks and few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.columns import column_named
from tillroll.llm.batches import make_list_array
from tillroll.llm.quantizer import Quantizer
from tillroll.llm.spreading import broadcast_if_small, with_group_aggregates
from tillroll.operators.components import connected_components
from tillroll.operators.groups import lookup
from tillroll.sources.workspace import materialize

# Tolerance for single-precision rounding in the distance lookup tables.
_ROUNDING_SLACK = 1e-2
_SENTINEL_ID = np.iinfo(np.int64).max
_EMPTY_LINKS = pa.table(
    dict.fromkeys(["point", "root", "n_links"], np.zeros(0, np.int64))
)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the index, which is trained on about `sample_rows` vectors and indexes all.

    `recall` is the target recall for pairs exactly at the similarity threshold; closer pairs have
    higher recall. Each shard holds about `shard_values` vector elements, and `least_shards` is the
    minimum number of shards.
    """

    recall: float = 0.97
    sample_rows: int = 32_768
    list_rows: int = 512
    subspace_dims: int = 8
    shard_values: int = 1 << 22
    least_shards: int = 6
    tile_members: int = 1024
    tile_queries: int = 2048


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    cosine: float = 0.9,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find near-duplicate vectors and group them into connected components.

    Candidate pairs are linked if their double-precision cosine similarity is at least `cosine`.
    Returns one row per ID with `n_links` (the number of linked vectors), `component_id` (the
    smallest ID in its component) and `kept` (whether the row has that ID).

    A separate index is built per dimension, so only vectors of equal length are compared. Null
    vectors, zero vectors and vectors with null or non-finite elements are never linked. IDs must
    be integers. Rows with a null ID are ignored, and rows that share an ID are deduplicated to
    their maximum valid vector. Empty input produces empty output.
    """
    vectors_df = materialize(
        _deduplicate_by_id(embeddings_df, id_column, vector_column)
    )
    digest = struct(xxhash64("vector"), F.hash("vector"))
    digests_df = vectors_df.dropna().select(
        "id", digest.alias("digest"), lit(1).alias("one")
    )
    exact_groups_df = materialize(
        with_group_aggregates(
            digests_df, "digest", "id", point=(F.min, "id"), copies=(F.sum, "one")
        ).select("id", "point", "copies")
    )
    points_df = materialize(
        vectors_df.join(exact_groups_df.where("id = point").drop("point"), "id")
    )
    empty_df = (
        points_df.select("id", "id", "copies").toDF("point", "root", "n_links").limit(0)
    )
    search_results = (
        _search_neighbors(same_dim_df, cosine, settings)
        for same_dim_df in _split_by_dimension(points_df)
    )
    links_df = materialize(reduce(DataFrame.union, search_results, empty_df))
    degrees_df = materialize(
        links_df.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    )
    components_df = connected_components(
        links_df.where("point != root").select("point", "root").distinct()
    )
    linked_df = (
        lookup(
            exact_groups_df,
            degrees_df.join(components_df.toDF("point", "root"), "point", "left"),
            "point",
            "left",
        )
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
        .withColumn("root", coalesce("root", "point"))
    )
    component_id = coalesce("root", "id")
    return vectors_df.join(linked_df, "id", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def measure_recall(
    embeddings_df: DataFrame,
    duplicates_df: DataFrame,
    cosine: float = 0.9,
    query_every: int = 100,
    block_queries: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the recall of `find_embedding_duplicates`, or 1 if there are no true links.

    Ground truth is computed by brute force. Vectors whose ID is divisible by `query_every` are
    compared with all others, in broadcast blocks of about `block_queries` vectors.
    """
    n_true_links = 0
    for same_dim_df in _split_by_dimension(
        materialize(_deduplicate_by_id(embeddings_df, id_column, vector_column))
    ):
        queries_df = same_dim_df.where(col("id") % query_every == 0)
        n_blocks = math.ceil(queries_df.count() / block_queries)
        for block_id in range(n_blocks):
            query_block = queries_df.where(
                pmod(xxhash64("id"), lit(n_blocks)) == block_id
            ).toArrow()
            if len(query_block):
                count_block_links = partial(
                    _count_links,
                    query_block["id"].to_numpy(),
                    _to_scaled_matrix(query_block),
                    cosine,
                )
                n_true_links += (
                    same_dim_df.mapInArrow(count_block_links, "n long")
                    .agg(F.sum("n"))
                    .first()[0]
                )
    query_results_df = duplicates_df.where(column_named(id_column) % query_every == 0)
    return (
        query_results_df.agg(F.sum("n_links")).first()[0] / n_true_links
        if n_true_links
        else 1.0
    )


def _deduplicate_by_id(
    embeddings_df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one row per `id` with its maximum finite, nonzero `vector`, or null if it has none."""
    vector = column_named(vector_column)
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    return (
        embeddings_df.select(
            column_named(id_column).cast("long"), when(is_valid, vector)
        )
        .toDF("id", "vector")
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _split_by_dimension(vectors_df: DataFrame) -> list[DataFrame]:
    """Return one DataFrame for each dimension shared by at least two vectors."""
    dims = array_size("vector")
    dim_counts_df = (
        vectors_df.groupBy(dims.alias("dims")).count().where("dims > 0 AND count > 1")
    )
    return [
        vectors_df.where(dims == n_dims)
        for n_dims, _ in sorted(dim_counts_df.collect())
    ]


def _search_neighbors(
    points_df: DataFrame, cosine: float, settings: IndexSettings
) -> DataFrame:
    """Build and search the index, returning `n_links` and `root` per tile and linked `point`."""
    n_points = points_df.count()
    sample_key = pmod(xxhash64("id"), lit(2**40))
    sample_df = points_df.where(
        sample_key < 2**40 * settings.sample_rows / n_points
    ).withColumn("lot", sample_key)
    sample = _l2_normalize(_to_scaled_matrix(sample_df.toArrow().sort_by("lot")))
    n_lists = math.ceil(n_points / settings.list_rows)
    quantizer = Quantizer.fit(sample, n_lists, settings.subspace_dims)
    n_probes = quantizer.sufficient_probes(sample, cosine, settings.recall)

    schema = f"{points_df.schema.toDDL()}, probes array<long>, codes array<tinyint>, error float"
    index_df = materialize(
        points_df.mapInArrow(partial(_index_batches, quantizer, n_probes), schema)
    )
    shard_rows = math.ceil(settings.shard_values / sample.shape[1])
    n_shards = max(math.ceil(n_points / shard_rows), settings.least_shards)

    def get_shard_id(list_id: Column) -> Column:
        # Consecutive lists share their first centroid, so shard by list ID range.
        return floor(list_id * n_shards / quantizer.n_lists)

    def count_slices(rows_per_slice: int) -> Column:
        return ceil(count("*") / rows_per_slice)

    nearest_list = F.slice("probes", 1, 1)
    shard_ids = array_distinct(transform("probes", get_shard_id))
    members_df = index_df.withColumn("probes", nearest_list).withColumn(
        "shard", shard_ids[0]
    )
    queries_df = index_df.select(
        *points_df.columns, "probes", explode(shard_ids).alias("shard")
    ).withColumn(
        "probes",
        F.filter("probes", lambda list_id: get_shard_id(list_id) == col("shard")),
    )
    # Split shards with many members or queries across several tasks to mitigate skew.
    slice_counts_df = materialize(
        members_df.groupBy("shard")
        .agg(count_slices(2 * shard_rows).alias("member_slice"))
        .join(
            queries_df.groupBy("shard").agg(
                count_slices(4 * shard_rows).alias("query_slice")
            ),
            "shard",
        )
    )

    def salt_and_group(df: DataFrame, salt_column: str, other_salt_column: str):
        """Hash each row to a slice, replicate it across the other side's slices, then group."""
        group_keys = ("shard", "member_slice", "query_slice")
        return (
            df.join(broadcast_if_small(slice_counts_df), "shard")
            .withColumn(salt_column, pmod(F.hash("id"), salt_column))
            .withColumn(
                other_salt_column, explode(sequence(lit(0), col(other_salt_column) - 1))
            )
            .toDF("shard", *df.drop("shard").columns, *group_keys[1:])
            .groupBy(*group_keys)
        )

    def search_shard(members: pa.Table, queries: pa.Table) -> pa.Table:
        tiles = _iter_tiles(members, queries, settings)
        return pa.concat_tables(
            [_EMPTY_LINKS, *(_search_tile(quantizer, cosine, *t) for t in tiles)]
        )

    return (
        salt_and_group(members_df, "member_slice", "query_slice")
        .cogroup(salt_and_group(queries_df, "query_slice", "member_slice"))
        .applyInArrow(search_shard, "point long, root long, n_links long")
    )


def _index_batches(
    quantizer: Quantizer, n_probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return make_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    for batch in filter(len, batches):
        vectors = _l2_normalize(_to_scaled_matrix(pa.table(batch)))
        probes = quantizer.nearest_lists(vectors, n_probes)
        codes, errors = quantizer.encode(vectors, probes[:, 0])
        yield (
            batch.append_column("probes", to_list_array(probes))
            .append_column("codes", to_list_array(codes.astype(np.int8)))
            .append_column("error", pa.array(errors, pa.float32()))
        )


def _iter_tiles(
    members: pa.Table, queries: pa.Table, settings: IndexSettings
) -> Iterator[tuple[int, pa.Table, pa.Table]]:
    """Yield (list ID, member block, query block) tiles for each probed list in a shard."""

    def split_by_list(table: pa.Table, block_size: int) -> dict[int, list[np.ndarray]]:
        list_ids = pc.list_flatten(table["probes"]).to_numpy()
        order = np.argsort(list_ids, kind="stable")
        unique_ids, starts = np.unique(list_ids[order], return_index=True)
        indices_by_list = np.split(
            pc.list_parent_indices(table["probes"]).to_numpy()[order], starts[1:]
        )
        return {
            list_id: np.split(indices, range(block_size, len(indices), block_size))
            for list_id, indices in zip(unique_ids, indices_by_list)
        }

    members = members.combine_chunks()
    queries = queries.combine_chunks()
    query_blocks = split_by_list(queries, settings.tile_queries)
    for list_id, member_blocks in split_by_list(members, settings.tile_members).items():
        for member_indices, query_indices in product(
            member_blocks, query_blocks.get(list_id, [])
        ):
            yield list_id, members.take(member_indices), queries.take(query_indices)


def _search_tile(
    quantizer: Quantizer,
    cosine: float,
    list_id: int,
    members: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    codes = members["codes"].combine_chunks().flatten().to_numpy().view(np.uint8)
    approx_distances = quantizer.distances(
        _l2_normalize(_to_scaled_matrix(queries)),
        list_id,
        codes.reshape(len(members), -1),
    )
    max_distances = (
        math.sqrt(2 - 2 * cosine) + members["error"].to_numpy() + _ROUNDING_SLACK
    )
    # Only the smaller ID of a pair acts as the query, so no link is counted twice.
    is_candidate = (approx_distances <= max_distances[:, None]) & (
        members["id"].to_numpy()[:, None] > queries["id"].to_numpy()
    )
    members, queries, is_candidate = _filter_to_paired(members, queries, is_candidate)
    is_link = is_candidate & (
        _cosine_similarities(_to_scaled_matrix(members), _to_scaled_matrix(queries))
        >= cosine
    )
    members, queries, is_link = _filter_to_paired(members, queries, is_link)

    member_ids = members["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    n_links = (
        is_link @ queries["copies"].to_numpy(),
        members["copies"].to_numpy() @ is_link,
    )
    return pa.table(
        {
            "point": np.r_[member_ids, query_ids],
            "root": np.r_[_min_connected_ids(is_link, query_ids)],
            "n_links": np.r_[n_links],
        }
    )


def _filter_to_paired(
    left: pa.Table, right: pa.Table, pair_mask: np.ndarray
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Filter both tables and their pair mask to the rows that appear in at least one pair."""
    left_mask = pair_mask.any(axis=1)
    right_mask = pair_mask.any(axis=0)
    return (
        left.filter(left_mask),
        right.filter(right_mask),
        pair_mask[left_mask][:, right_mask],
    )


def _min_connected_ids(
    is_link: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the smallest column ID connected to each row and column, using label propagation."""
    column_labels = column_ids
    while True:
        row_labels = np.where(is_link, column_labels, _SENTINEL_ID).min(
            axis=1, initial=_SENTINEL_ID
        )
        updated_labels = np.where(is_link, row_labels[:, None], _SENTINEL_ID).min(
            axis=0, initial=_SENTINEL_ID
        )
        if (updated_labels == column_labels).all():
            return row_labels, column_labels
        column_labels = updated_labels


def _count_links(
    query_ids: np.ndarray,
    queries: np.ndarray,
    cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in map(
            pa.table, pa.table(batch).to_batches(IndexSettings.tile_members)
        ):
            is_not_self = chunk["id"].to_numpy()[:, None] != query_ids
            is_link = is_not_self & (
                _cosine_similarities(_to_scaled_matrix(chunk), queries) >= cosine
            )
            yield pa.record_batch({"n": [is_link.sum()]})


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack vectors as float64, scaling each by a power of two so squaring cannot overflow."""
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    matrix = values.reshape(len(table), len(values) // max(len(table), 1))
    return np.ldexp(
        matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return left @ right.T / norms
