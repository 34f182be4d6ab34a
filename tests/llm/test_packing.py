import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import WORD_ENDS, load_reference_tokenizer
from tillroll.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack,
    place_by_dot_product,
    tokenize_and_split,
)
from tillroll.llm.queries import packed_documents
from tillroll.llm.tokenizing import Vocabulary


def collect_contiguous_sequences(rows) -> list[list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for segments in sequences.values():
        lengths = [row.length for row in segments]
        assert [row.offset for row in segments] == [0, *accumulate(lengths[:-1])]
    return list(sequences.values())


def pack_rows(spark, rows, limits, **options):
    examples_df = with_conflicting_columns(
        spark.createDataFrame(rows, "name int, length int, loss int")
    )
    return pack(examples_df, col("length"), col("loss"), limits, **options)


def test_packs_every_token_exactly_once_with_little_padding(spark, medium_dir):
    tokenizer = load_reference_tokenizer(WORD_ENDS)
    expected = []
    for doc in read_table_rows(medium_dir, "documents"):
        token_ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc["doc_id"], start, len(chunk), checksum, len(token_ids))
            )
    rows = packed_documents(spark, medium_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_lengths = [
        sum(row.length for row in segments)
        for segments in collect_contiguous_sequences(rows)
    ]
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.985 * 4096 * len(
        sequence_lengths
    )


def test_packing_is_compact_within_limits_and_independent_of_row_order(spark):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=512, segments=6, loss_tokens=200)
    lengths = [rng.randint(10, 200) for _ in range(900)]
    rows = [(n, length, rng.randint(0, length)) for n, length in enumerate(lengths)]
    actual = pack_rows(spark, rows, limits, pool_examples=300).collect()
    sequences = collect_contiguous_sequences(actual)
    assert_same_rows([row[:3] for row in actual], rows)
    for segments in sequences:
        assert sum(row.length for row in segments) <= 512 and len(segments) <= 6
        assert sum(row.loss for row in segments) <= 200
    assert len(sequences) <= 1.12 * math.ceil(
        sum(loss_tokens for *_, loss_tokens in rows) / 200
    )
    assert_same_rows(pack_rows(spark, rows[::-1], limits, pool_examples=300), actual)


def test_examples_with_complementary_demands_share_a_sequence():
    # Longest-first packing would pair the two examples with no loss tokens and need three sequences.
    demands = np.array([[5, 5, 4, 4], [1, 1, 1, 1], [0, 0, 4, 4]])
    bins, _ = place_by_dot_product(demands, np.array([10, 2, 4]))
    assert bins.tolist() == [0, 1, 0, 1]


def test_examples_that_cannot_be_packed_get_null_sequence_id_and_offset(spark):
    rows = [(1, None, 1), (2, 0, 0), (3, 11, 1), (4, 8, 6), (None, 10, None)]
    actual = pack_rows(spark, rows, SequenceLimits(10, 2, 5)).select(
        "name", "sequence_id", "offset"
    )
    assert_same_rows(actual, [(None, 0, 0), *((n, None, None) for n in (1, 2, 3, 4))])
    assert pack_rows(spark, [], SequenceLimits()).collect() == []


def test_duplicate_rows_are_distributed_across_pools(spark):
    actual = pack_rows(
        spark, [(1, 5, 5)] * 400, SequenceLimits(10, 2, 10), pool_examples=50
    ).collect()
    assert sum(map(len, collect_contiguous_sequences(actual))) == 400
    assert len({row.sequence_id >> 32 for row in actual}) == 8


def test_assembled_sequences_preserve_document_tokens(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(4), 200))]
    limits = SequenceLimits(64, 4, 64)
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    chunks_df = tokenize_and_split(
        create_documents_df(spark, rows), Vocabulary(spark, WORD_ENDS), 2, 64
    )
    packed_df = pack(chunks_df, col("length"), col("length"), limits)
    segments = []
    for _, ids, lengths in assemble_sequences(packed_df, -1, limits).collect():
        assert ids[sum(lengths) :] == [-1] * (64 - sum(lengths))
        segments += [
            ids[end - length : end] for length, end in zip(lengths, accumulate(lengths))
        ]
    tokenizer = load_reference_tokenizer(WORD_ENDS)
    tokenized_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    assert_same_rows(
        segments,
        [
            ids[start : start + 64]
            for ids in tokenized_docs
            for start in range(0, len(ids), 64)
        ],
    )
