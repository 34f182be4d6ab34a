"""Count tokens per document without fully tokenizing each document.

A tokenizer splits text into pre-tokens and encodes each independently. Each distinct pre-token in
the corpus is therefore encoded once, keeping only its piece count. A document's token count is the
sum of those piece counts weighted by its pre-token frequencies.

Word frequencies are heavily skewed, so the join is split in two: the most frequent pre-tokens are
broadcast for a map-side join, and only the rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from tillroll.functions.columns import column_named
from tillroll.functions.text import null_to_empty
from tillroll.llm.batches import (
    make_list_array,
    map_texts,
    counts_to_row_indices,
    row_sums,
    make_struct_array,
    iter_text_slices,
)
from tillroll.llm.tokenizing import Vocabulary
from tillroll.sources.workspace import materialize

# Larger slices reduce the number of pre-tokens duplicated across slices.
_SLICE_BYTES = 8 << 20
_MAX_BROADCAST_PRETOKEN_BYTES = 48
_FREQUENCIES_SCHEMA = (
    "common_tokens long, rare array<struct<pretoken: string, frequency: long>>"
)


def token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_pretokens: int = 500_000,
) -> DataFrame:
    """Return each row's ID, UTF-8 `n_bytes` and `n_tokens`, without adding special tokens.

    Every input row produces one output row, even if its ID is null or duplicated. Null texts count
    as empty, and texts are never truncated. `broadcast_pretokens` limits the broadcast part of
    the join and does not affect the result.
    """
    text = null_to_empty(column_named(text_column))
    piece_counts = materialize(pretoken_pieces(docs, vocabulary, text_column))
    common = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_pretokens(piece_counts, broadcast_pretokens)
    )
    count_pretokens = partial(_count_pretokens, vocabulary, common)
    # Materialize the row IDs before using them so that a task retry cannot change them.
    doc_counts = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            column_named(id_column).alias("id"),
            octet_length(text).cast("long").alias("n_bytes"),
            map_texts(text, count_pretokens, _FREQUENCIES_SCHEMA, _SLICE_BYTES).alias(
                "counts"
            ),
        )
    )
    rare_counts = (
        doc_counts.select("row", inline("counts.rare"))
        .join(piece_counts.select("pretoken", "n_pieces"), "pretoken")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("n_pieces")).alias("rare_tokens"))
    )
    n_tokens = col("counts.common_tokens") + coalesce("rare_tokens", lit(0))
    return doc_counts.join(rare_counts, "row", "left").select(
        col("id").alias(id_column), "n_bytes", n_tokens.alias("n_tokens")
    )


def pretoken_pieces(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Return each distinct `pretoken` in the corpus with its `frequency` and `n_pieces`."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch.column(0), _SLICE_BYTES):
                pretokens, _ = vocabulary.pretokens(texts)
                frequency = np.bincount(pretokens.indices.to_numpy())
                yield pa.record_batch(
                    {"pretoken": pretokens.dictionary, "frequency": frequency}
                )

    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return vocabulary.encode(pretokens).value_lengths()

    return (
        docs.select(null_to_empty(column_named(text_column)))
        .mapInArrow(count_frequencies, "pretoken string, frequency long")
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn("n_pieces", map_texts(col("pretoken"), count_pieces, "int"))
    )


def _most_frequent_pretokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` most frequent short pre-tokens, with a power-of-two frequency cutoff."""
    short_pretokens = piece_counts.where(
        octet_length("pretoken") <= _MAX_BROADCAST_PRETOKEN_BYTES
    )
    frequency_bucket = length(F.bin("frequency"))
    bucket_sizes = dict(short_pretokens.groupBy(frequency_bucket).count().collect())
    top_buckets = [
        cutoff
        for cutoff in bucket_sizes
        if sum(n for bucket, n in bucket_sizes.items() if bucket >= cutoff) <= limit
    ]
    selected = short_pretokens.where(frequency_bucket.isin(top_buckets)).select(
        "pretoken", "n_pieces"
    )
    return selected.toArrow().combine_chunks()


def _count_pretokens(
    vocabulary: Vocabulary, common: Broadcast, texts: pa.Array
) -> pa.Array:
    """Return each text's token count for common pre-tokens and the frequencies of its rare ones."""
    pretokens, counts = vocabulary.pretokens(texts)
    pairs, frequency = np.unique(
        counts_to_row_indices(counts) << 32 | pretokens.indices.to_numpy(),
        return_counts=True,
    )
    doc_idx = pairs >> 32
    pretoken_idx = pairs & 0xFFFFFFFF
    common_idx = (
        pc.index_in(common.value["pretoken"], pretokens.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    n_pieces = np.full(len(pretokens.dictionary), -1)
    n_pieces[common_idx[common_idx >= 0]] = common.value["n_pieces"].to_numpy()[
        common_idx >= 0
    ]
    is_rare = n_pieces[pretoken_idx] < 0
    n_pairs = np.bincount(doc_idx, minlength=len(texts))
    rare = make_struct_array(
        pretoken=pretokens.dictionary.take(pretoken_idx[is_rare]),
        frequency=frequency[is_rare],
    )
    return make_struct_array(
        common_tokens=row_sums(
            np.where(is_rare, 0, frequency * n_pieces[pretoken_idx]), n_pairs
        ),
        rare=make_list_array(rare, row_sums(is_rare, n_pairs)),
    )
