"""Document fingerprints based on content-defined chunking, robust to insertions and deletions.

A rolling gear hash is computed over the UTF-8 bytes, and a chunk ends where the hash falls below a
threshold. Boundaries therefore depend on content, and an edit only changes nearby chunks. Chunking
is normalised as in Xia et al., "FastCDC" (2016): the threshold is stricter before the target chunk
size and looser after it, which reduces the variance in chunk size.

A fingerprint is the sorted set of a text's chunks. Each chunk is packed into one integer, with a
47-bit digest in the high bits and its byte length, used as its weight, in the low bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    size,
    transform,
    try_divide,
)

from tillroll.functions.columns import column_named
from tillroll.llm.batches import map_texts, splitmix64, to_utf8_buffers

CHUNK_BYTES = 64

_LENGTH_MASK = 0xFFFF
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK
# A 16-bit gear hash depends on the last 16 bytes. Only a text's final chunk can be shorter.
_WINDOW = 16
GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)


def fingerprint(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Fingerprint a text without truncating it. Null or empty text yields an empty array."""
    if not 2 * _WINDOW <= chunk_bytes <= _LENGTH_MASK // 4:
        raise ValueError(f"chunks of about {chunk_bytes} bytes are not supported")
    return map_texts(text, partial(_compute_fingerprints, chunk_bytes), "array<long>")


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add or replace the `fingerprint` column, preserving all rows including duplicates."""
    return docs.withColumn(
        "fingerprint", fingerprint(column_named(text_column), chunk_bytes)
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction of `query` chunks also in `reference`, weighted by byte length.

    An empty `query` scores 1 if `reference` is also empty, and 0 otherwise.
    """
    ratio = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def format_fingerprint(chunks: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return array_join(transform(chunks, lambda chunk: F.hex(chunk)), " ")


def chunk_spans(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[int]]:
    """Yield each text's chunk boundaries as offsets into the concatenated UTF-8 buffer."""
    data, offsets = to_utf8_buffers(texts)
    hashes = GEAR_TABLE[data]
    # Doubling the span four times gives every position its `(previous << 1) + gear` hash.
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    base_threshold = 2**_WINDOW // chunk_bytes
    strict = (hashes < base_threshold // 2).tobytes()
    loose = (hashes < base_threshold * 2).tobytes()
    min_size = max(_WINDOW, chunk_bytes // 4)
    max_size = chunk_bytes * 4
    for start, end in pairwise(offsets.tolist()):
        boundaries = [start]
        while start < end:
            target_end = min(start + chunk_bytes, end)
            max_end = min(start + max_size, end)
            start = (
                strict.find(1, start + min_size - 1, target_end) + 1
                or loose.find(1, target_end, max_end) + 1
                or max_end
            )
            boundaries.append(start)
        yield boundaries


def _compute_fingerprints(chunk_bytes: int, texts: pa.Array) -> pa.Array:
    data = to_utf8_buffers(texts)[0].tobytes()
    digest = xxhash.xxh3_64_intdigest
    chunk_sets = (
        {
            digest(data[start:end]) & _DIGEST_MASK | end - start
            for start, end in pairwise(boundaries)
        }
        for boundaries in chunk_spans(texts, chunk_bytes)
    )
    return pa.array(map(sorted, chunk_sets), pa.list_(pa.int64()))


def _total_chunk_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK)
    )
