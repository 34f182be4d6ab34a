"""A Bloom filter over an ID column, built and applied with built-in Spark functions.

All bits for an ID are stored in one 64-bit word, as in Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters" (2007), so a membership test takes one hash and one lookup. The words
are broadcast as a table of blocks, so each executor holds one copy regardless of its task count.

Spark's runtime Bloom filter is unsuitable here: it is only created when the build side is already
small enough to broadcast, and is limited to 8 MB.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillroll.functions.money import null_to_zero
from tillroll.sources.workspace import materialize

_WORDS_PER_BLOCK = 64
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# The false positive rate is about 1 in 200 at the target size and 1 in 6 at the minimum.
_TARGET_BITS_PER_ID = 16
_MIN_BITS_PER_ID = 4
_BITS_SET_PER_ID = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of `n_blocks` blocks. `blocks` stores only those with a bit set."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, ids: DataFrame, n_ids: int, max_bytes: int) -> BloomFilter | None:
        """Build a filter from a column of up to `n_ids` IDs, or None if `max_bytes` is too small."""
        target_blocks = -(-max(n_ids, 1) * _TARGET_BITS_PER_ID // _BLOCK_BITS)
        n_blocks = min(target_blocks, 8 * max_bytes // _BLOCK_BITS)
        if n_blocks * _BLOCK_BITS < max(n_ids, 1) * _MIN_BITS_PER_ID:
            return None
        block, word, mask = _bit_positions(ids[0], n_blocks)
        word_indices = sequence(lit(0), lit(_WORDS_PER_BLOCK - 1))
        blocks = (
            ids.groupBy(block.alias("block"), word.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .groupBy("block")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
            .select(
                "block",
                transform(word_indices, lambda i: null_to_zero(col("words")[i])),
            )
        )
        return cls(materialize(blocks.toDF("_block", "_words")), n_blocks)

    def keep(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return all rows whose ID is in the filter, plus any false positives."""
        block, word, mask = _bit_positions(col(id_column), self.n_blocks)
        is_set = get("_words", word).bitwiseAND(mask) == mask
        return df.join(
            broadcast(self.blocks), (col("_block") == block) & is_set, "left_semi"
        )


def _bit_positions(key: Column, n_blocks: int) -> tuple[Column, Column, Column]:
    """Derive an ID's block index, word index and bit mask from separate parts of one hash."""
    digest = xxhash64(key)
    word, *bit_offsets = (
        shiftright(digest, 6 * part).bitwiseAND(63).cast("int")
        for part in range(1 + _BITS_SET_PER_ID)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    block = shiftrightunsigned(digest, 6 * (1 + _BITS_SET_PER_ID)) % n_blocks
    return block, word, reduce(Column.bitwiseOR, bits)
