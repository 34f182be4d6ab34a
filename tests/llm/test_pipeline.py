import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    random_words,
    shingles,
    brute_force_jaccard_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_token_counts import WORD_ENDS, load_reference_tokenizer
from tillroll.llm.tables import read_table, materialize_step
from tillroll.sources.workspace import scratch_scope


def extract_segments(sequences_df) -> list[tuple]:
    """Return the document ID, start offset and token IDs of every segment."""
    segments = []
    for row in sequences_df.collect():
        ends = list(accumulate(row.segment_lengths))
        assert (
            row.input_ids[ends[-1] :] == [2] * (4096 - ends[-1])
            and len(row.input_ids) == 4096
        )
        for origin, start, end in zip(row.origins, [0, *ends], ends):
            segments.append((*origin, row.input_ids[start:end]))
    return segments


def expected_pieces(docs) -> list[tuple]:
    tokenizer = load_reference_tokenizer(WORD_ENDS)
    chunks = []
    for doc in docs:
        token_ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        chunks += [
            (doc.doc_id, start, token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        ]
    return chunks


def test_each_stage_processes_full_output_of_previous_stage(spark, small_dir):
    source_df = read_table(spark, small_dir, "documents")
    edge_case_rows = [
        (-1 - n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    labels = read_table_rows(small_dir, "labels")
    trusted_df = source_df.where(
        source_df.doc_id == next(row["doc_id"] for row in labels if row["quality"])
    )
    duplicate_row = tuple(trusted_df.first())
    edge_case_rows += [duplicate_row, (None, *duplicate_row[1:])]
    docs = with_conflicting_columns(
        source_df.union(
            spark.createDataFrame(edge_case_rows, source_df.schema).coalesce(1)
        )
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize_step(spark, lambda: stage(spark, outputs[-1], small_dir))
        )
    assert all(df.dtypes == docs.dtypes for df in outputs[:-1])
    raw, filtered = (by_id(df.distinct()) for df in outputs[:2])
    deduplicated, redacted, mixed = map(by_id, outputs[2:-1])

    assert filtered.items() <= raw.items() and outputs[1].count() == len(filtered) + 1
    assert (
        sum((label["doc_id"] in filtered) != label["quality"] for label in labels) <= 1
    )

    shingle_sets = {
        doc_id: shingles(row.text, 5)
        for doc_id, row in filtered.items()
        if doc_id is not None
    }
    assert (
        deduplicated
        == {
            doc_id: filtered[doc_id]
            for doc_id in [
                None,
                *brute_force_jaccard_components(shingle_sets, 80).values(),
            ]
        }
        != filtered
    )

    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    for doc_id, row in redacted.items():
        original_text = deduplicated[doc_id].text or ""
        assert not reference_spans(row.text or "") and (row.n_chars or 0) == len(
            row.text or ""
        )
        assert (row.text != deduplicated[doc_id].text) == bool(
            reference_spans(original_text) or "token = " in original_text
        )

    assert mixed.items() < redacted.items() and mixed
    assert_same_rows(extract_segments(outputs[-1]), expected_pieces(mixed.values()))


def test_written_sequences_match_tokenized_redacted_texts(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "sequences")
    with scratch_scope(spark):
        corpus_pipeline.run(spark, small_dir, output_dir)
    segments = extract_segments(spark.read.parquet(output_dir))
    docs = read_table(spark, small_dir, "documents")
    docs = docs.where(docs.doc_id.isin({doc_id for doc_id, _, _ in segments}))
    redacted = corpus_pipeline.redact_personal_data(spark, docs, small_dir).collect()
    assert set(redacted) != set(docs.collect())
    assert_same_rows(segments, expected_pieces(redacted))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_in_isolation(spark, small_dir, name):
    # The email address is synthetic.
    long_text = (
        " ".join(random_words(random.Random(1), 40_000)) + " write to ann@example.org"
    )
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text),
        (3, "x"),
        (None, "x"),
        (None, None),
    ]
    rows = [
        (doc_id and -doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in texts
    ]
    schema = read_table(spark, small_dir, "documents").schema
    docs = with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))
    input_rows = docs.collect()
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    if name == "packing":
        assert_same_rows(extract_segments(result_df), expected_pieces(input_rows))
        return
    output_rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    if name == "near_duplicates":
        assert_same_rows(output_rows, {row for row in input_rows if row.doc_id != -20})
    elif name == "personal_data":
        changed_rows = set(output_rows) - set(input_rows)
        assert len(output_rows) == len(input_rows) and {
            row.doc_id for row in changed_rows
        } == {-20, -21}
        assert not any(
            "@" in row.text or row.n_chars != len(row.text) for row in changed_rows
        )
    else:
        assert_same_rows(output_rows, [row for row in input_rows if row in output_rows])


def test_empty_corpus_produces_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        schema = pq.read_schema(f"{small_dir}/{name}")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
