"""Pack examples into training sequences under multiple capacity constraints.

Each example is a demand vector (token count, one segment, loss token count), and each sequence is
a bin with a capacity per dimension. Sequences are filled one at a time using the dot-product
heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011): among the examples that
still fit, pick the one whose demand vector best aligns with the remaining capacity.

Examples are hash-partitioned into pools of a fixed expected size, each packed independently.
This shuffles the corpus, bounds the work per task, and produces the same sequences on any cluster.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll.functions.columns import column_named
from tillroll.llm.batches import (
    make_list_array,
    map_texts,
    counts_to_offsets,
    ranges,
    make_struct_array,
)
from tillroll.llm.tokenizing import Vocabulary
from tillroll.sources.workspace import materialize

_PIECES_SCHEMA = "array<struct<start: long, length: long, ids: array<int>, ids_crc32: long, doc_tokens: long>>"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    max_tokens: int = SequenceLimits.tokens,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id` and split into chunks of at most `max_tokens`.

    Returns one row per chunk: the document ID, the chunk's `start` and `length` within the
    document's `doc_tokens` tokens, its token `ids`, and `ids_crc32`, their checksum when encoded as
    little-endian 32-bit integers. Null or empty text yields only `end_id`. Rows with null or
    duplicate IDs are still tokenized.
    """
    tokenize_batch = partial(_tokenize_and_split_batch, vocabulary, end_id, max_tokens)
    chunks = map_texts(column_named(text_column), tokenize_batch, _PIECES_SCHEMA)
    return docs.select(
        column_named(id_column).alias("id"), chunks.alias("pieces")
    ).select(col("id").alias(id_column), inline("pieces"))


def pack(
    examples: DataFrame,
    tokens: Column,
    loss_tokens: Column,
    limits: SequenceLimits = SequenceLimits(),
    pool_examples: int = 2048,
) -> DataFrame:
    """Assign each example a `sequence_id` and a zero-based token `offset` within that sequence.

    Overwrites those two columns if present and preserves all rows and other columns. Duplicate rows
    are packed separately, and ties are broken by row hash. Null `loss_tokens` are treated as zero.
    Both columns are null if an example's token count is null or non-positive, or if the example
    alone exceeds a limit.
    """
    payload = [
        column_named(name) for name in examples.drop("sequence_id", "offset").columns
    ]
    hashed_df = materialize(
        examples.select(
            struct(*payload).alias("example"),
            coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
            greatest(loss_tokens.cast("long"), lit(0)).alias("loss_tokens"),
        ).withColumn("lot", xxhash64(col("example").cast("string")))
    )
    n_pools = max(1, math.ceil(hashed_df.count() / pool_examples))
    schema = (
        StructType([hashed_df.schema["example"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("lot")
        demands = np.array(
            [pool["tokens"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        bins, offsets = place_by_dot_product(demands, np.array(astuple(limits)))
        sequence_ids = pool["pool"].to_numpy() << 32 | bins
        assignments = [
            pa.array(column, mask=bins < 0) for column in (sequence_ids, offsets)
        ]
        return pa.table([pool["example"], *assignments], names=schema.names)

    return (
        _assign_pools(hashed_df, n_pools, pool_examples)
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("example.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_df: DataFrame,
    pad_id: int,
    limits: SequenceLimits = SequenceLimits(),
    origin: Sequence[str] = (),
) -> DataFrame:
    """Concatenate the `ids` of packed examples into padded `input_ids`, with `segment_lengths`.

    If `origin` lists input columns, an `origins` column holds their values for each segment.
    """
    origin_fields = (
        [struct(*map(column_named, origin)).alias("origins")] if origin else []
    )
    sorted_segments = sort_array(collect_list(struct("offset", "ids", *origin_fields)))
    ids = flatten("segments.ids")
    padded_ids = concat(ids, array_repeat(lit(pad_id), limits.tokens - size(ids)))
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_segments.alias("segments"))
        .select(
            "sequence_id",
            padded_ids.alias("input_ids"),
            transform("segments.ids", lambda segment: size(segment)).alias(
                "segment_lengths"
            ),
            *["segments.origins"] * len(origin_fields),
        )
    )


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index (-1 if unassigned) and its offset in the first dimension.

    Each column of `demands` is one item.
    """
    bins, offsets = np.full((2, demands.shape[1]), -1)
    unassigned = np.flatnonzero(
        (demands[0] > 0) & (demands <= capacity[:, None]).all(axis=0)
    )
    # Normalize each dimension by its capacity and weight it by total demand relative to capacity.
    weights = demands[:, unassigned].sum(axis=1) / capacity.astype(float) ** 3
    n_bins = 0
    while len(unassigned):
        remaining_capacity = capacity.copy()
        candidates = unassigned
        while len(candidates):
            best = candidates[
                np.argmax((weights * remaining_capacity) @ demands[:, candidates])
            ]
            bins[best], offsets[best] = n_bins, capacity[0] - remaining_capacity[0]
            remaining_capacity -= demands[:, best]
            fits = (demands[:, candidates] <= remaining_capacity[:, None]).all(axis=0)
            candidates = candidates[fits & (candidates != best)]
        unassigned = unassigned[bins[unassigned] < 0]
        n_bins += 1
    return bins, offsets


def _assign_pools(df: DataFrame, n_pools: int, pool_examples: int) -> DataFrame:
    """Assign materialized rows to pools by row hash (`lot`).

    To avoid skew, heavily duplicated rows are distributed by file name and row index instead.
    """
    hot_keys_df = materialize(
        df.groupBy("lot").count().where(col("count") > pool_examples)
    )
    if hot_keys_df.isEmpty():
        return df.withColumn("pool", pmod("lot", lit(n_pools)))
    location_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    partition_key = when(col("count").isNull(), col("lot")).otherwise(col("stored_at"))
    return (
        df.withColumn("stored_at", location_hash)
        .join(hot_keys_df, "lot", "left")
        .select(*df.columns, pmod(partition_key, lit(n_pools)).alias("pool"))
    )


def _tokenize_and_split_batch(
    vocabulary: Vocabulary, end_id: int, max_tokens: int, texts: pa.Array
) -> pa.Array:
    ids, counts = vocabulary.text_ids(texts)
    ids = np.insert(ids, counts_to_offsets(counts)[1:], end_id).astype(
        "<i4", copy=False
    )
    n_chunks = counts // max_tokens + 1
    doc_tokens = np.repeat(counts + 1, n_chunks)
    start = ranges(0, n_chunks) * max_tokens
    length = np.minimum(doc_tokens - start, max_tokens)
    checksums = [
        zlib.crc32(ids[begin:end])
        for begin, end in pairwise(counts_to_offsets(length).tolist())
    ]
    chunks = make_struct_array(
        start=start,
        length=length,
        ids=make_list_array(ids, length),
        ids_crc32=np.array(checksums, np.int64),
        doc_tokens=doc_tokens,
    )
    return make_list_array(chunks, n_chunks)
