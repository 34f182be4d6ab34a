"""K-d trees over the letter counts of words.

Equal-length words are stored as a matrix of code points, one word per row. Counts are unary-encoded
with one bit per splitting plane ("this letter occurs at least k times"). A bounding box's lower
corner is then the AND of its points and its upper corner their OR. The L1 distance from a point to
a box is the sum of two popcounts: the letters to add and the letters to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import (
    slice_by_size,
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
)

# These batch sizes limit memory usage during a search.
_QUERY_BATCH_SIZE = 1024
_LETTER_BATCH_SIZE = 1 << 22


def to_code_points(words: pa.Array, length: int) -> np.ndarray:
    """Convert equal-length words to a matrix of code points."""
    encoded = "".join(words.to_pylist()).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4").reshape(len(words), length)


@dataclass(frozen=True)
class LetterBitPlanes:
    """Splitting planes for each letter in `alphabet`, up to its maximum count in `most`."""

    alphabet: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, *words: np.ndarray) -> LetterBitPlanes:
        alphabet = np.unique(np.concatenate([matrix.ravel() for matrix in words]))
        counts = [
            _count_letters(matrix, alphabet).max(axis=0, initial=0) for matrix in words
        ]
        return cls(alphabet, np.max(counts, axis=0))

    def points(self, words: np.ndarray) -> np.ndarray:
        """Encode letter counts as packed bits, ignoring unknown letters and clipping at `most`."""
        counts = _count_letters(words, self.alphabet)
        return _pack_bits(
            counts[:, counts_to_row_indices(self.most)] >= ranges(1, self.most)
        )

    def letters(self, points: np.ndarray) -> np.ndarray:
        """Decode each point to its letter. Points must have exactly one bit set."""
        plane = 64 * points.argmax(axis=1) + np.bitwise_count(
            points.max(axis=1) - np.uint64(1)
        )
        return np.repeat(self.alphabet, self.most)[plane]


@dataclass(frozen=True)
class LetterTree:
    """An array-backed k-d tree.

    Each node has a bounding box from `low` to `high`, the index of its first `child` (-1 for a
    leaf), and the index of a representative `point`.
    """

    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    point: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, leaf_points: float = 1, tight: bool = True
    ) -> LetterTree:
        """Split breadth-first until each leaf has at most `leaf_points` or only identical points.

        With `tight`, nodes use minimal bounding boxes. Otherwise the leaves partition the whole
        space, so a tree built from a sample can assign any word to a leaf.
        """
        bits = _unpack_bits(points)
        order = np.arange(len(points))
        sizes = np.array([len(points)])
        low, high = np.zeros_like(bits[:1]), np.ones_like(bits[:1])
        levels, n_nodes = [], 0
        while len(sizes):
            offsets = counts_to_offsets(sizes)[:-1]
            n_nodes = n_nodes + len(sizes)
            bit_counts = np.add.reduceat(bits[order], offsets, dtype=np.int32)
            plane = abs(2 * bit_counts - sizes[:, None].astype(np.int32)).argmin(axis=1)
            n_above = bit_counts[np.arange(len(sizes)), plane]
            is_inner = (sizes > leaf_points) & (n_above > 0) & (n_above < sizes)
            if tight:
                low, high = bit_counts == sizes[:, None], bit_counts > 0
            child = np.where(is_inner, n_nodes + 2 * (np.cumsum(is_inner) - 1), -1)
            levels.append((_pack_bits(low), _pack_bits(high), child, order[offsets]))

            node = counts_to_row_indices(sizes)
            order = order[is_inner[node]]
            node = node[is_inner[node]]
            order = order[
                np.argsort(2 * node + bits[order, plane[node]], kind="stable")
            ]
            sizes = np.column_stack([sizes - n_above, n_above])[is_inner].ravel()
            low, high = (
                np.repeat(corner[is_inner], 2, axis=0) for corner in (low, high)
            )
            high[np.arange(0, len(sizes), 2), plane[is_inner]] = False
            low[np.arange(1, len(sizes), 2), plane[is_inner]] = True
        return cls(*map(np.concatenate, zip(*levels)))

    def search(
        self, queries: np.ndarray, gains: int, losses: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) indices within `gains` letter additions and `losses` removals."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        matches = [(query[:0], node[:0])]
        while len(query):
            n_added, n_removed = np.zeros((2, len(query)), np.int32)
            for query_bits, low, high in zip(queries.T, self.low.T, self.high.T):
                n_added += np.bitwise_count(low[node] & ~query_bits[query])
                n_removed += np.bitwise_count(query_bits[query] & ~high[node])
            in_range = (n_added <= gains) & (n_removed <= losses)
            query, node = query[in_range], node[in_range]
            is_leaf = self.child[node] < 0
            matches.append((query[is_leaf], node[is_leaf]))
            query = np.repeat(query[~is_leaf], 2)
            node = (self.child[node[~is_leaf], None] + [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*matches)))


class WordIndex:
    """An index of distinct equal-length words, backed by a tree with one leaf per anagram group."""

    def __init__(self, words: np.ndarray, planes: LetterBitPlanes) -> None:
        """Build the index. `planes` must cover both `words` and all future query words."""
        self._planes = planes
        self._length = words.shape[1]
        self._spellings = _to_binary_keys(words)
        self._points = np.unique(planes.points(words), axis=0)
        self._tree = LetterTree.grow(self._points)

    def one_edit_from(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of query words and of indexed words at edit distance 1.

        Query words must be the same length as the indexed words or one letter longer.
        """
        points, group, sizes = np.unique(
            self._planes.points(words), axis=0, return_inverse=True, return_counts=True
        )
        by_group = np.argsort(group, kind="stable")
        offsets = counts_to_offsets(sizes)
        gains = int(words.shape[1] == self._length)
        for start in range(0, len(points), _QUERY_BATCH_SIZE):
            query, leaf = self._tree.search(
                points[start : start + _QUERY_BATCH_SIZE], gains, 1
            )
            query = query + start
            target = self._points[self._tree.point[leaf]]
            # A single edit always changes the letter counts.
            differs = (points[query] != target).any(axis=1)
            query, target = query[differs], target[differs]
            removed = self._planes.letters(points[query] & ~target)
            added = self._planes.letters(target & ~points[query]) if gains else removed
            for batch in slice_by_size(
                sizes[query] * words.shape[1], _LETTER_BATCH_SIZE
            ):
                counts = sizes[query[batch]]
                rows = by_group[ranges(offsets[query[batch]], counts)]
                letters = (
                    np.repeat(letter[batch], counts) for letter in (removed, added)
                )
                yield from self._in_order(words, rows, *letters)

    def _in_order(
        self,
        words: np.ndarray,
        rows: np.ndarray,
        removed: np.ndarray,
        added: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Verify letter order without a cross join of the two anagram groups.

        The counts determine the removed and added letters, so only the edit position is searched.
        """
        is_editable = words[rows] == removed[:, None]
        is_deletion = words.shape[1] > self._length
        if is_deletion:
            # Deleting any one of a run of equal letters gives the same word.
            is_editable[:, 1:] &= ~is_editable[:, :-1]
        candidate, position = np.nonzero(is_editable)
        for batch in slice_by_size(
            np.full(len(position), words.shape[1]), _LETTER_BATCH_SIZE
        ):
            query_rows = rows[candidate[batch]]
            edited = words[query_rows]
            if is_deletion:
                is_before = np.arange(self._length) < position[batch, None]
                edited = np.where(is_before, edited[:, :-1], edited[:, 1:])
            else:
                edited[np.arange(len(query_rows)), position[batch]] = added[
                    candidate[batch]
                ]
            match_rows = (
                pc.index_in(_to_binary_keys(edited), self._spellings)
                .fill_null(-1)
                .to_numpy()
            )
            yield query_rows[match_rows >= 0], match_rows[match_rows >= 0]


def _to_binary_keys(words: np.ndarray) -> pa.Array:
    key_type = pa.binary(words.itemsize * words.shape[1])
    return pa.Array.from_buffers(
        key_type, len(words), [None, pa.py_buffer(words.tobytes())]
    )


def _count_letters(words: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    letter_idx = np.searchsorted(alphabet, words).clip(max=len(alphabet) - 1)
    flat_idx = (np.arange(len(words))[:, None] * len(alphabet) + letter_idx)[
        alphabet[letter_idx] == words
    ]
    counts = np.bincount(flat_idx, minlength=len(words) * len(alphabet)).astype(
        np.int32
    )
    return counts.reshape(len(words), len(alphabet))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bits(points: np.ndarray) -> np.ndarray:
    packed_bytes = np.ascontiguousarray(points).view(np.uint8)
    return np.unpackbits(packed_bytes, axis=1, bitorder="little").view(bool)
