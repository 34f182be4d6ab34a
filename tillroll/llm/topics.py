"""Topic assignment for an unlabelled corpus by clustering TF-IDF vectors.

The texts are scanned once to count their hashed tokens. Spark aggregates document frequencies over
the corpus, and each TF-IDF vector is projected to a few hundred dimensions with random signs
(Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", 2009). Spherical k-means
then runs over all the vectors; only its initial centres come from a bounded sample.

Languages differ far more than topics do, so each language's mean vector is subtracted first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, struct, xxhash64

from tillroll.functions.columns import column_named
from tillroll.llm.batches import (
    map_texts,
    counts_to_offsets,
    counts_to_row_indices,
    splitmix64,
    make_struct_array,
    to_utf8_buffers,
)
from tillroll.llm.shingles import Words
from tillroll.llm.spreading import sum_batch_arrays
from tillroll.llm.tables import materialize_step
from tillroll.sources.workspace import materialize

_TERM_BUCKETS = 1 << 16
_DIMENSIONS = 256
# Languages are hashed into this many slots; languages that collide share a mean.
_LANGUAGE_SLOTS = 1024
_TERM_COUNT_DTYPE = np.dtype([("term", "<u2"), ("count", "u1")])
_TERM_COUNTS_SCHEMA = "n_tokens long, entries binary"
_KMEANS_RESTARTS = 8
_SAMPLE_PASSES = 15

# Maps a batch of texts to their flattened token ids and the token count per text.
TokenizeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ClusteringSettings:
    """K-means settings for topic clustering.

    The initial centres are the best of several restarts on `sample_rows` rows. Iteration over all
    documents stops when the relative gain in mean cosine similarity is at most `least_gain`, or
    after `most_passes` iterations.
    """

    n_topics: int = 8
    sample_rows: int = 4096
    least_gain: float = 0.01
    most_passes: int = 10


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the word count per text."""
    words = Words.of(texts)
    return words.digests(np.arange(len(words.starts)), 1), np.diff(words.offsets)


def with_topics(
    docs: DataFrame,
    language: Column,
    clustering: ClusteringSettings = ClusteringSettings(),
    tokens: TokenizeFn = hashed_words,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with `n_tokens` and a zero-based `topic`, and materialize the result.

    `tokens` splits on whitespace by default; pass `Vocabulary.text_ids` to use a model's tokenizer.

    All rows and other columns are preserved, but existing `n_tokens` and `topic` columns are
    overwritten. Texts are not truncated, and those that are null or have no tokens get a null
    topic. Duplicate rows are all counted, null is treated as its own language, ties go to the lower
    topic number, and empty input gives empty output.
    """
    other_columns = docs.drop(text_column, "n_tokens", "topic").columns
    slot = pmod(xxhash64(language), lit(_LANGUAGE_SLOTS))
    terms = map_texts(
        column_named(text_column), partial(_count_terms, tokens), _TERM_COUNTS_SCHEMA
    )

    def vectorize_docs() -> DataFrame:
        # Add a placeholder field because Parquet cannot store an empty struct.
        row = struct(*map(column_named, other_columns), lit(0).alias("n_tokens"))
        term_counts = materialize(
            docs.select(row, slot, terms).toDF("row", "slot", "terms")
        )
        doc_freqs = sum_batch_arrays(
            term_counts[["terms.entries"]], _document_frequencies, (_TERM_BUCKETS + 1,)
        )
        idf = np.log((2 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
        project_udf = arrow_udf(lambda terms: _project_tfidf(idf, terms), "binary")
        row = col("row").withField("n_tokens", col("terms.n_tokens")).alias("row")
        return term_counts.select(
            row, "slot", project_udf("terms.entries").alias("vector")
        )

    def label_docs() -> DataFrame:
        vectorized = materialize_step(docs.sparkSession, vectorize_docs)
        vectors = vectorized.select("slot", "vector").dropna()
        sums = sum_batch_arrays(
            vectors, _language_sums, (_LANGUAGE_SLOTS, _DIMENSIONS + 1)
        )
        means = (sums[:, :-1] / sums[:, -1:].clip(1)).astype(np.float32)
        centres = _fit_centres(vectors, means, clustering)
        topic_udf = arrow_udf(
            lambda slot, vector: _assign_topics(means, centres, slot, vector), "int"
        )
        topic = topic_udf("slot", "vector")
        return vectorized.select(
            col("row").withField("topic", topic).alias("row")
        ).select("row.*")

    return materialize_step(docs.sparkSession, label_docs)


def _fit_centres(
    vectors: DataFrame, means: np.ndarray, clustering: ClusteringSettings
) -> np.ndarray:
    # Deduplicate before sampling so that a heavily repeated vector cannot fill the sample.
    hashes = vectors.select(xxhash64("slot", "vector").alias("lot")).distinct()
    sampled_hashes = broadcast(hashes.orderBy("lot").limit(clustering.sample_rows))
    sample = vectors.withColumn("lot", xxhash64("slot", "vector")).join(
        sampled_hashes, "lot", "semi"
    )
    sample = sample.distinct().toArrow().sort_by("lot").combine_chunks()
    if not len(sample):
        return np.zeros((1, _DIMENSIONS), np.float32)
    points = _centre_vectors(means, sample["slot"].chunk(0), sample["vector"].chunk(0))
    restarts = (
        _fit_sample_centres(points, clustering.n_topics, seed)
        for seed in range(_KMEANS_RESTARTS)
    )
    centres, score = (
        max(restarts, key=lambda centres: (points @ centres.T).max(axis=1).sum()),
        0.0,
    )
    for _ in range(clustering.most_passes):
        sums = sum_batch_arrays(
            vectors, partial(_batch_cluster_sums, means, centres), centres.shape
        )
        centres, prev_score, score = (
            _l2_normalize(sums),
            score,
            np.linalg.norm(sums, axis=1).sum(),
        )
        if score <= (1 + clustering.least_gain) * prev_score:
            break
    return centres


def _fit_sample_centres(points: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    """Run spherical k-means with k-means++ initialization."""
    rng = np.random.default_rng(seed)
    centres = []
    distances = np.ones(len(points))
    for _ in range(n_clusters):
        centres.append(points[rng.choice(len(points), p=distances / distances.sum())])
        distances = np.minimum(distances, 1 - points @ centres[-1]).clip(1e-9)
    centres = np.array(centres)
    for _ in range(_SAMPLE_PASSES):
        centres = _l2_normalize(_cluster_sums(centres, points))
    return centres


def _batch_cluster_sums(
    means: np.ndarray, centres: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    return _cluster_sums(centres, _centre_vectors(means, *batch.columns))


def _cluster_sums(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        np.eye(len(centres), dtype=np.float32)[(points @ centres.T).argmax(axis=1)].T
        @ points
    )


def _count_terms(tokens: TokenizeFn, texts: pa.Array) -> pa.Array:
    token_ids, n_tokens = tokens(texts)
    terms = (token_ids % _TERM_BUCKETS).astype(np.int64)
    doc_term_keys, counts = np.unique(
        counts_to_row_indices(n_tokens) * _TERM_BUCKETS + terms, return_counts=True
    )
    entries = np.rec.fromarrays(
        [doc_term_keys % _TERM_BUCKETS, counts.clip(max=255)], _TERM_COUNT_DTYPE
    )
    entries = _as_binary(
        entries, np.bincount(doc_term_keys // _TERM_BUCKETS, minlength=len(texts))
    )
    return make_struct_array(n_tokens=n_tokens.astype(np.int64), entries=entries)


def _document_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    """Return each term's document frequency, followed by the total document count."""
    entries, _ = _from_binary(batch[0], _TERM_COUNT_DTYPE)
    return np.append(np.bincount(entries["term"], minlength=_TERM_BUCKETS), len(batch))


def _project_tfidf(idf: np.ndarray, terms: pa.Array) -> pa.Array:
    """Project each text's TF-IDF vector and quantize it to int8; null if the text has no terms."""
    entries, counts = _from_binary(terms, _TERM_COUNT_DTYPE)
    signed_idf = idf * np.where(splitmix64(np.arange(_TERM_BUCKETS)) & 1, 1, -1)
    weights = (1 + np.log(entries["count"], dtype=np.float32)) * signed_idf[
        entries["term"]
    ]
    flat_indices = (
        counts_to_row_indices(counts) * _DIMENSIONS + entries["term"] % _DIMENSIONS
    )
    vectors = np.bincount(flat_indices, weights, len(terms) * _DIMENSIONS).reshape(
        -1, _DIMENSIONS
    )
    vectors = vectors * (127 / abs(vectors).max(axis=1, keepdims=True).clip(1e-30))
    packed = _as_binary(
        vectors.round().astype(np.int8), np.full(len(terms), _DIMENSIONS)
    )
    return packed.take(pa.array(np.arange(len(terms)), mask=counts == 0))


def _language_sums(batch: pa.RecordBatch) -> np.ndarray:
    """Sum the unit vectors per language slot, with the vector count in the last column."""
    slots = batch["slot"].to_numpy()
    points = _decode_unit_vectors(batch["vector"])
    sums = np.zeros((_LANGUAGE_SLOTS, _DIMENSIONS + 1))
    for slot, count in zip(*np.unique(slots, return_counts=True)):
        sums[slot] = [*points[slots == slot].sum(axis=0, dtype=float), count]
    return sums


def _assign_topics(
    means: np.ndarray, centres: np.ndarray, slots: pa.Array, vectors: pa.Array
) -> pa.Array:
    has_words = np.asarray(vectors.is_valid())
    topics = np.zeros(len(vectors), np.int32)
    points = _centre_vectors(means, slots.filter(has_words), vectors.drop_null())
    topics[has_words] = (points @ centres.T).argmax(axis=1)
    return pa.array(topics, mask=~has_words)


def _centre_vectors(
    means: np.ndarray, slots: pa.Array, vectors: pa.Array
) -> np.ndarray:
    return _l2_normalize(_decode_unit_vectors(vectors) - means[slots.to_numpy()])


def _decode_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return _l2_normalize(
        _from_binary(vectors, np.dtype(np.int8))[0].reshape(-1, _DIMENSIONS)
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1e-6)


def _as_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each row's values into one binary value, which Spark transfers much faster than an array."""
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _from_binary(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(packed)
    return data.view(dtype), np.diff(offsets) // dtype.itemsize
