"""Deduplicate passages across documents, keeping each in the first document that contains it.

Paragraphs are matched by MinHash LSH, with bands tuned for recall at the threshold. Candidates are
verified by the exact Jaccard similarity of their shingles, and each connected component of verified
pairs keeps its paragraphs in one document only. Lines and whole texts of any length are also
matched exactly, by digest.

Paragraph similarity misses a passage embedded in unrelated paragraphs, so long runs of words are
also matched exactly, without emitting a row per run. Identical runs have the same minimizer (the
window with the smallest hash), as in the winnowing of Schleimer et al. (2003), and consecutive runs
that share a minimizer form a *stretch*. Most stretches have a unique minimizer, and most of the
rest match in full. Individual runs are compared only where different stretches share a minimizer,
which happens at passage boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
)

from tillroll.llm.batches import map_texts, iter_text_slices
from tillroll.llm.linking import threshold_to_fraction, find_similarity_components
from tillroll.llm.passage_units import (
    CLEANED_SCHEMA,
    UNITS_SCHEMA,
    MatchSettings,
    cut_copies,
    runs_at,
    shingle_sets_at,
    units_of,
)
from tillroll.llm.spreading import broadcast_if_small, with_group_aggregates
from tillroll.llm.tables import select_texts_with_ids, materialize_step
from tillroll.operators.groups import Groups, lookup
from tillroll.sources.workspace import materialize

_TEXT_KEY = ["id", "version"]
_SPAN_KEY = [*_TEXT_KEY, "word", "n_words"]
_RUNS_SCHEMA = "id long, version long, word int, digest long, last long"


def remove_shared_passages(
    docs: DataFrame,
    matching: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each shared passage from every document except the one with the smallest ID.

    Returns one row per input row: its ID, the cleaned text, the `removed` spans as end-exclusive
    code point offsets, `removed_chars`, and `shared_chars`. `shared_chars` also counts shared text
    that is retained: first occurrences and isolated short lines. Passages repeated only within a
    single document are not removed.

    Null and empty texts are returned unchanged, and long texts are never truncated. IDs must be
    integers, and rows with a null ID are ignored. Rows with the same ID are each cleaned, but are
    not matched against each other. Empty input produces empty output.
    """
    texts = select_texts_with_ids(docs, id_column, text_column)
    with_spans = texts.join(
        _group_spans_by_text(_find_matches(texts, matching)), _TEXT_KEY, "left"
    )
    cleaned = _map_in_slices(with_spans, partial(cut_copies, matching), CLEANED_SCHEMA)
    return cleaned.toDF(id_column, text_column, *cleaned.columns[2:])


def find_shared_passages(
    docs: DataFrame,
    matching: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all matches used by `remove_shared_passages`, including those too short to remove.

    Each row has the document ID, the zero-based index of the first `word`, `n_words`, and
    `is_copy`, which is true if the span duplicates one in an earlier document. Matches may overlap.
    """
    matches = _find_matches(
        select_texts_with_ids(docs, id_column, text_column), matching
    )
    return matches.drop("version").withColumnRenamed("id", id_column)


def _find_matches(texts: DataFrame, matching: MatchSettings) -> DataFrame:
    """Find and materialize every span that a text shares with another document."""
    spark = texts.sparkSession

    def match_paragraphs_and_runs() -> DataFrame:
        units_col = map_texts(
            col("text"), partial(units_of, matching), UNITS_SCHEMA
        ).alias("units")
        units = materialize(
            texts.select(*_TEXT_KEY, units_col).select(*_TEXT_KEY, "units.*")
        )
        paragraphs = materialize_step(
            spark, partial(_find_shared_paragraphs, units, texts, matching)
        )
        return paragraphs.union(_find_shared_runs(units, texts, matching))

    return materialize_step(spark, match_paragraphs_and_runs)


def _find_shared_paragraphs(
    units: DataFrame, texts: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Find the paragraphs, lines and texts whose connected component spans multiple documents."""
    paragraphs = units.select(*_TEXT_KEY, inline("paragraphs"))
    buckets = Groups.of(
        paragraphs.select(explode("bands").alias("key"), "digest"), "key"
    )
    # Identical paragraphs share a node, so a bucket with one distinct digest needs no verification.
    collisions = materialize(
        buckets.with_aggregates(least=F.min("digest"), most=F.max("digest"))
        .rows()
        .where("least < most")
        .select("key", col("digest").alias("id"))
        .distinct()
    )

    def load_shingle_sets(digests: DataFrame) -> DataFrame:
        spans = (
            lookup(paragraphs, digests.toDF("digest"), "digest", "left_semi")
            .groupBy("digest")
            .agg(F.min(struct(*_SPAN_KEY)).alias("place"))
            .select("place.*", "digest")
        )
        kernel = partial(shingle_sets_at, matching)
        return _map_in_slices(
            _join_texts_with_spans(spans, texts),
            kernel,
            "id long, shingles array<long>",
        )

    components = find_similarity_components(
        collisions, load_shingle_sets, threshold_to_fraction(matching.threshold)
    )
    nodes = paragraphs.drop("bands").union(units.select(*_TEXT_KEY, inline("verbatim")))
    clustered = materialize(
        lookup(nodes, components.toDF("digest", "component"), "digest", "left").select(
            *_SPAN_KEY, coalesce("component", "digest").alias("cluster")
        )
    )
    return _shared(
        with_group_aggregates(
            clustered, "cluster", "id", first=(F.min, "id"), last=(F.max, "id")
        )
    )


def _find_shared_runs(
    units: DataFrame, texts: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Find shared stretches, plus shared runs within the first occurrence of each stretch."""
    by_minimizer = Groups.of(
        units.select(*_TEXT_KEY, inline("stretches")), "window"
    ).with_aggregates(
        first=F.min("id"), last=F.max("id"), least=F.min("digest"), most=F.max("digest")
    )
    candidates = by_minimizer.rows().where("first < last")
    candidates = materialize(
        candidates.selectExpr(*_SPAN_KEY, "digest", "least < most AS disputed")
    )
    stretches = materialize(_with_occurrence_bounds(candidates, col("id")))
    # Later occurrences are already marked as duplicates in full, so only expand the first into runs.
    to_expand = stretches.where("disputed AND id = first").select(*_SPAN_KEY, "last")
    runs = materialize(
        _map_in_slices(
            _join_texts_with_spans(to_expand, texts),
            partial(runs_at, matching),
            _RUNS_SCHEMA,
        )
    )
    runs = _with_occurrence_bounds(
        runs.withColumnRenamed("last", "holder"), col("holder")
    )
    return _shared(stretches).union(
        _shared(runs.withColumn("n_words", lit(matching.run_words)))
    )


def _with_occurrence_bounds(df: DataFrame, last_doc_id: Column) -> DataFrame:
    """Add `first` (minimum `id`) and `last` (maximum `last_doc_id`) for each row's `digest`."""
    return (
        Groups.of(df, "digest")
        .with_aggregates(first=F.min("id"), last=F.max(last_doc_id))
        .rows()
    )


def _shared(spans: DataFrame) -> DataFrame:
    return spans.where("first < last").selectExpr(*_SPAN_KEY, "id > first AS is_copy")


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect each text's spans into `places`. The array holds at most a few spans per word."""
    span = struct(*spans.drop(*_TEXT_KEY).columns)
    return (
        spans.repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(collect_set(span).alias("places"))
    )


def _join_texts_with_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Inner join the deduplicated texts with their spans, collected as `places`."""
    spans_by_text = materialize(_group_spans_by_text(spans))
    matched_texts = texts.join(
        broadcast_if_small(spans_by_text.select("id")), "id", "left_semi"
    )
    return matched_texts.dropDuplicates(_TEXT_KEY).join(spans_by_text, _TEXT_KEY)


def _map_in_slices(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `kernel` to Arrow batches, sliced to limit the amount of `text` per call."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"].fill_null("")):
                yield kernel(batch[: len(texts)])
                batch = batch[len(texts) :]

    return df.mapInArrow(map_batches, schema)
