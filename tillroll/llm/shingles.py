"""Compute 64-bit hashes of the words and word shingles in a slice of texts.

Words are split on ASCII whitespace, and only A-Z is lowercased. A shingle is a sequence of
consecutive words; a text shorter than the shingle size yields a single shingle of all its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tillroll.llm.batches import (
    make_byte_lookup,
    make_list_array,
    map_texts,
    counts_to_offsets,
    ranges,
    row_sums,
    splitmix64,
    from_utf8_buffers,
    to_utf8_buffers,
)

_WHITE_SPACE = make_byte_lookup(b" \t\n\v\f\r")
# Odd base of the polynomial rolling hash over word sequences, modulo 2**64.
_HASH_BASE = 0xD1342543DE82EF95


def word_spans(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a buffer of concatenated texts."""
    is_word_byte = ~_WHITE_SPACE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


@dataclass(frozen=True)
class Words:
    """Words indexed consecutively across a slice of texts. `offsets` delimit each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    _prefix_hashes: np.ndarray
    _inverse_powers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = to_utf8_buffers(pc.ascii_lower(texts))
        starts, ends = word_spans(data, text_offsets)
        words = from_utf8_buffers(
            data[~_WHITE_SPACE[data]], counts_to_offsets(ends - starts)
        ).dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        terms = hashes[words.indices.to_numpy()] * _powers(_HASH_BASE, len(starts))
        prefix_hashes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(starts))
        return cls(
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            prefix_hashes,
            inverse_powers,
        )

    def digests(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent hash of each word range."""
        sums = (
            self._prefix_hashes[start_indices + n_words]
            - self._prefix_hashes[start_indices]
        )
        return splitmix64(sums * self._inverse_powers[start_indices])

    def shingles(
        self, start_indices: np.ndarray, n_words: np.ndarray, shingle_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes, in order and including duplicates, and the count per word range."""
        lengths = np.minimum(n_words, shingle_size)
        counts = np.where(n_words > 0, n_words - lengths + 1, 0)
        return (
            self.digests(ranges(start_indices, counts), np.repeat(lengths, counts)),
            counts,
        )

    def shingle_sets(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and the count per text."""
        return self.distinct_shingles(
            self.offsets[:-1], np.diff(self.offsets), shingle_size
        )

    def distinct_shingles(
        self, start_indices: np.ndarray, n_words: np.ndarray, shingle_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word range's distinct shingle hashes and the count per range."""
        hashes, counts = self.shingles(start_indices, n_words, shingle_size)
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], row_sums(is_first, counts)


def shingle_set(text: Column, shingle_size: int) -> Column:
    """Return a text's distinct shingle hashes, or an empty array if it is null or has no words."""

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, counts = Words.of(texts).shingle_sets(shingle_size)
        return make_list_array(hashes.view(np.int64), counts)

    return map_texts(text, compute_shingle_sets, "array<long>")


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
