"""Arrow and NumPy helpers for code that runs on executors.

A list column is represented as a flat array of values plus `counts`, the list length of each row.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillroll.functions.text import null_to_empty

SLICE_BYTES = 2 << 20


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` as a scalar Arrow UDF, one slice of texts at a time, treating null as ''."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_text_slices(batch, slice_bytes))
            _release_freed_memory()

    # Mark the UDF nondeterministic so that filter pushdown doesn't evaluate it twice.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(
        null_to_empty(text)
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Slice the array to bound memory. Excluding its last text, a slice is under `slice_bytes`."""
    return (
        texts[span]
        for span in slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return contiguous slices that each total under `target_size`, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of `to_utf8_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def make_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each row."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each row's integer or boolean values, returning 0 for empty rows."""
    is_nonempty = counts > 0
    sums = np.add.reduceat(values, counts_to_offsets(counts)[:-1][is_nonempty])
    result = np.zeros(len(counts), sums.dtype)
    result[is_nonempty] = sums
    return result


def make_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-row counts."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _release_freed_memory() -> None:
    """Return freed memory to the OS so reused workers don't retain earlier stages' peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
