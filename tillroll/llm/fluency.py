"""An n-gram fluency model, trained on trusted reference texts, that scores two properties.

* Spelling: the surprisal of each byte given the previous two.
* Word order: the negative pointwise mutual information of each boundary bigram, which is the last
  byte of one word and the first byte of the next.

Counts are split into two folds by a hash of the text's size, and each text is scored against the
opposite fold. This prevents leakage: reference texts score no better than other good texts, so a
classifier cannot learn to recognise the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.batches import (
    counts_to_row_indices,
    ranges,
    splitmix64,
    iter_text_slices,
    to_utf8_buffers,
)
from tillroll.llm.shingles import Words
from tillroll.llm.spreading import sum_batch_arrays

# Keep slices small, since each input byte expands to several intermediate values.
SLICE_BYTES = 512 << 10

_HASH_BITS = 18
# Per fold: byte trigrams, their two-byte contexts, boundary bigrams, and their left and right bytes.
_TABLE_SIZES = (1 << _HASH_BITS, 1 << 16, 1 << 16, 1 << 8, 1 << 8)
# Smooth each score with this many average pseudo-words to reduce variance on short texts.
_AVERAGE_WORDS = 30
_BYTES_PER_WORD = 6
# Additive smoothing: one pseudocount per context, split evenly across all possible next bytes.
_UNSEEN_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class FluencyModel:
    """Count tables indexed by n-gram and fold, with the baseline surprisal in `usual`."""

    counts: tuple[np.ndarray, ...]
    usual: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(cls, texts: DataFrame) -> FluencyModel:
        """Count the n-grams in a column of non-null texts in a single pass.

        Only the fixed-size aggregated counts are collected to the driver.
        """

        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(map(count_grams, iter_text_slices(batch[0], SLICE_BYTES)))

        return cls.of_counts(
            sum_batch_arrays(texts, count_batch, (2 * sum(_TABLE_SIZES),))
        )

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> FluencyModel:
        """Build a model from summed `count_grams` results."""
        tables = np.split(counts.astype(np.float64), 2 * np.cumsum(_TABLE_SIZES)[:-1])
        return cls(
            tuple(table.astype(np.float32) for table in tables),
            _baseline_surprisal(tables),
        )

    def oddness(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return each text's mean spelling and word-order surprisal above the baseline, in bits."""
        sums, sizes = self._surprise(texts, words)
        pseudocounts = np.array([[_AVERAGE_WORDS * _BYTES_PER_WORD], [_AVERAGE_WORDS]])
        return (sums - np.array(self.usual)[:, None] * sizes) / (sizes + pseudocounts)

    def _surprise(self, texts: pa.Array, words: Words) -> np.ndarray:
        sizes, indices = _extract_ngrams(texts, words)
        trigram, context, bigram, left, right = (
            table[idx ^ 1] for table, idx in zip(self.counts, indices)
        )
        expected = left * right / max(self.counts[-1].sum() / 2, 1)
        surprisals = map(
            np.log2,
            [
                (context + 1) / (trigram + _UNSEEN_PROBABILITY),
                (expected + 1) / (bigram + 1),
            ],
        )
        sums = [
            np.bincount(counts_to_row_indices(n), bits, len(texts))
            for n, bits in zip(sizes, surprisals)
        ]
        return np.array([sums, sizes])


def count_grams(texts: pa.Array) -> np.ndarray:
    """Count the n-grams in `texts` and return the concatenated count tables."""
    _, indices = _extract_ngrams(texts, Words.of(texts))
    return np.concatenate(
        [
            np.bincount(idx, minlength=2 * size)
            for idx, size in zip(indices, _TABLE_SIZES)
        ]
    )


def _baseline_surprisal(counts: list[np.ndarray]) -> tuple[float, float]:
    """Return the training texts' mean surprisal per trigram and per boundary bigram, in bits.

    Each fold's counts give the lookup frequencies for the other fold, avoiding a second pass.
    """
    tables = [table.reshape(-1, 2) for table in counts]
    n_trigram, n_context, n_bigram, _, _ = tables
    trigram, context, bigram, left, right = (table[:, ::-1] for table in tables)
    expected = (left[:, None] * right).reshape(-1, 2) / max(right.sum() / 2, 1)
    spelling = (n_context * np.log2(context + 1)).sum()
    spelling -= (n_trigram * np.log2(trigram + _UNSEEN_PROBABILITY)).sum()
    word_order = (n_bigram * np.log2((expected + 1) / (bigram + 1))).sum()
    return spelling / max(n_trigram.sum(), 1), word_order / max(n_bigram.sum(), 1)


def _extract_ngrams(
    texts: pa.Array, words: Words
) -> tuple[list[np.ndarray], Iterator[np.ndarray]]:
    """Return trigram and boundary bigram totals per text, and the indices into each count table."""
    data, offsets = to_utf8_buffers(texts)
    n_words = np.diff(words.offsets)
    n_trigrams = (np.diff(offsets) - 2).clip(0)
    n_bigrams = (n_words - 1).clip(0)
    text_folds = (splitmix64(np.diff(offsets) << 24 ^ n_words) & 1).astype(np.uint32)
    data = data.astype(np.uint32)
    byte_idx = ranges(offsets[:-1], n_trigrams)
    word_idx = ranges(words.offsets[:-1], n_bigrams)
    context = data[byte_idx] << 8 | data[byte_idx + 1]
    left = data[words.ends[word_idx] - 1]
    right = data[words.starts[word_idx + 1]]
    ngrams = (
        _fibonacci_hash(context << 8 | data[byte_idx + 2]),
        context,
        left << 8 | right,
        left,
        right,
    )
    folds = [np.repeat(text_folds, n_trigrams)] * 2 + [
        np.repeat(text_folds, n_bigrams)
    ] * 3
    return [n_trigrams, n_bigrams], (
        2 * ngram + fold for ngram, fold in zip(ngrams, folds)
    )


def _fibonacci_hash(ngrams: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing to 32-bit integers."""
    return ngrams * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)
