"""Parity sketches of sets.

Each element of a set flips the bit indexed by its hash. Elements common to two sets flip the
same bits in both, so the Hamming distance between two sketches is a lower bound on the size of the
sets' symmetric difference, regardless of sketch width or hash collisions.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.batches import counts_to_offsets, counts_to_row_indices


def bit_sketches(hashes: np.ndarray, counts: np.ndarray, n_words: int) -> np.ndarray:
    """Return each set's parity sketch as a row of `n_words` 64-bit words."""
    sketches = np.zeros(len(counts) * n_words, np.uint64)
    word_indices = (
        counts_to_row_indices(counts) * n_words + (hashes >> 6).view(np.int64) % n_words
    )
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches.reshape(len(counts), n_words)


def hamming_distances(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `sketch` to each row of `other_sketches`."""
    return np.bitwise_count(other_sketches ^ sketch).sum(axis=1, dtype=np.int64)


def segment_digests(
    hashes: np.ndarray, counts: np.ndarray, n_segments: np.ndarray
) -> np.ndarray:
    """Partition each set's sketch into `n_segments` segments and return a 64-bit digest for each.

    This sketch has one bit per possible hash, because narrow segments of unrelated sets would
    collide by chance. It is never materialized: each segment is represented by the XOR of its
    set bit positions, or 0 if the segment is empty.
    """
    offsets = counts_to_offsets(n_segments)
    segment_indices = (hashes >> 1).view(np.int64) % np.repeat(n_segments, counts)
    digests = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        digests, np.repeat(offsets[:-1], counts) + segment_indices, hashes
    )
    return digests
