"""Executor-side kernels that extract matchable spans from texts and remove duplicate ones.

A span is identified by `word`, the index of its first word in the text, and its length `n_words`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.batches import (
    make_list_array,
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
    row_sums,
    splitmix64,
    from_utf8_buffers,
    make_struct_array,
    to_utf8_buffers,
)
from tillroll.llm.shingles import Words, word_spans

_SPAN_FIELDS = "word: int, n_words: int, digest: long"
UNITS_SCHEMA = f"""
    paragraphs array<struct<{_SPAN_FIELDS}, bands: array<long>>>,
    verbatim array<struct<{_SPAN_FIELDS}>>,
    stretches array<struct<{_SPAN_FIELDS}, window: long>>
"""
CLEANED_SCHEMA = """
    id long, text string, removed array<struct<start: long, end: long>>,
    removed_chars long, shared_chars long
"""


@dataclass(frozen=True)
class MatchSettings:
    """Settings for detecting shared passages and choosing which duplicates to remove.

    Every word belongs to exactly one paragraph: either a line of at least `paragraph_words` words,
    or a block of consecutive shorter lines. Two paragraphs with similarity `threshold` share an LSH
    bucket with probability `recall`, using at most `n_hashes` MinHash values. Lines and whole texts
    of any length are also matched exactly, as is every run of `run_words` consecutive words.
    `window_words` tunes the run search and does not affect results.

    Adjacent or overlapping duplicates are removed if they cover at least `least_words` words, or if
    duplicates make up most of the text. This preserves an isolated heading or greeting in an
    otherwise original text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    paragraph_words: int = 20
    recall: float = 0.999
    n_hashes: int = 64
    run_words: int = 51
    window_words: int = 30
    least_words: int = 20


def tune_bands(threshold: float, recall: float, n_hashes: int) -> tuple[int, int]:
    """Return (bands, rows per band) with the most rows that achieve `recall` at `threshold`."""
    for rows in range(n_hashes, 0, -1):
        for bands in range(1, n_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{n_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def units_of(matching: MatchSettings, texts: pa.Array) -> pa.Array:
    """Extract each text's matchable spans as a `UNITS_SCHEMA` struct.

    `verbatim` holds the lines and the whole text, excluding any that is already a paragraph.
    """
    words = Words.of(texts)

    def build_span_lists(
        first_words: np.ndarray, n_words: np.ndarray, **extra_fields: pa.Array
    ) -> pa.Array:
        counts = np.diff(np.searchsorted(first_words, words.offsets))
        word = (first_words - words.offsets[counts_to_row_indices(counts)]).astype(
            np.int32
        )
        digest = words.digests(first_words, n_words).view(np.int64)
        spans = make_struct_array(
            word=word, n_words=n_words.astype(np.int32), digest=digest, **extra_fields
        )
        return make_list_array(spans, counts)

    line_ends = np.flatnonzero(to_utf8_buffers(texts)[0] == ord("\n"))
    line_bounds = np.union1d(np.searchsorted(words.starts, line_ends), words.offsets)
    is_long = np.diff(line_bounds) >= matching.paragraph_words
    paragraph_bounds = np.unique(
        np.r_[line_bounds[:-1][is_long], line_bounds[1:][is_long], words.offsets]
    )
    paragraphs = paragraph_bounds[:-1], np.diff(paragraph_bounds)
    bands = _band_keys(*words.shingles(*paragraphs, matching.shingle_words), matching)
    exact_spans = np.union1d(
        _spans_between(line_bounds), _spans_between(np.unique(words.offsets))
    )
    verbatim = np.divmod(
        np.setdiff1d(exact_spans, _spans_between(paragraph_bounds)), 1 << 32
    )
    *stretches, minimizers = _group_runs_by_minimizer(words, matching)
    return make_struct_array(
        paragraphs=build_span_lists(*paragraphs, bands=bands),
        verbatim=build_span_lists(*verbatim),
        stretches=build_span_lists(*stretches, window=minimizers.view(np.int64)),
    )


def shingle_sets_at(matching: MatchSettings, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct `shingles` of each span in `places`, with the span's digest as `id`."""
    words, (_, first_words, n_words) = _extract_words_and_spans(rows)
    hashes, counts = words.distinct_shingles(
        first_words, n_words, matching.shingle_words
    )
    digests = rows["places"].flatten().field("digest")
    return pa.record_batch(
        {"id": digests, "shingles": make_list_array(hashes.view(np.int64), counts)}
    )


def runs_at(matching: MatchSettings, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Explode each span in `places` into word runs, carrying over its `last` document ID."""
    words, (text_indices, first_words, n_words) = _extract_words_and_spans(rows)
    counts = n_words - matching.run_words + 1
    run_starts = ranges(first_words, counts)
    span_indices = counts_to_row_indices(counts)
    return pa.record_batch(
        {
            "id": rows["id"].take(text_indices[span_indices]),
            "version": rows["version"].take(text_indices[span_indices]),
            "word": (run_starts - words.offsets[text_indices[span_indices]]).astype(
                np.int32
            ),
            "digest": words.digests(run_starts, matching.run_words).view(np.int64),
            "last": rows["places"].flatten().field("last").take(span_indices),
        }
    )


def cut_copies(matching: MatchSettings, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Remove duplicate spans from each text and return a `CLEANED_SCHEMA` batch.

    `places` lists each text's shared spans, with duplicates flagged by `is_copy`.
    """
    data, byte_offsets = to_utf8_buffers(rows["text"].fill_null(""))
    word_starts, word_ends = word_spans(data, byte_offsets)
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    text_indices, first_words, n_words = _flatten_spans(rows, word_offsets)
    to_remove = np.flatnonzero(np.asarray(rows["places"].flatten().field("is_copy")))
    duplicates = text_indices[to_remove], first_words[to_remove], n_words[to_remove]
    to_remove = to_remove[
        _should_remove(matching.least_words, *duplicates, np.diff(word_offsets))
    ]
    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)

    def merge_spans(
        selection: np.ndarray | slice,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the selected spans; return byte bounds, code point bounds and counts per text."""
        first, last = _merge_intervals(
            first_words[selection], (first_words + n_words - 1)[selection]
        )
        counts = np.diff(np.searchsorted(first, word_offsets))
        byte_bounds = np.array(
            [
                byte_offsets[counts_to_row_indices(counts)],
                word_starts[first],
                word_ends[last],
            ]
        )
        char_bounds = byte_bounds - np.searchsorted(continuation_positions, byte_bounds)
        return byte_bounds[1:], char_bounds[1:] - char_bounds[0], counts

    removed_byte_bounds, (start, end), counts = merge_spans(to_remove)
    _, (shared_start, shared_end), shared_counts = merge_spans(slice(None))
    lengths = np.diff(np.r_[0, removed_byte_bounds.T.ravel(), len(data)])
    cleaned_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    texts = from_utf8_buffers(
        cleaned_bytes,
        counts_to_offsets(np.diff(byte_offsets) - row_sums(lengths[1::2], counts)),
    )
    return pa.record_batch(
        {
            "id": rows["id"],
            "text": pc.if_else(rows["text"].is_valid(), texts, None),
            "removed": make_list_array(make_struct_array(start=start, end=end), counts),
            "removed_chars": row_sums(end - start, counts),
            "shared_chars": row_sums(shared_end - shared_start, shared_counts),
        }
    )


def _should_remove(
    min_words: int,
    text_indices: np.ndarray,
    first_words: np.ndarray,
    n_words: np.ndarray,
    text_lengths: np.ndarray,
) -> np.ndarray:
    """Return a mask of the duplicate spans to remove, given each text's length in words."""
    # Leave a gap in the word indices after each text so spans from different texts never merge.
    starts, ends = _merge_intervals(
        first_words + text_indices, first_words + text_indices + n_words
    )
    group = np.searchsorted(starts, first_words + text_indices, side="right") - 1
    group_text_indices = np.zeros(len(starts), np.int64)
    group_text_indices[group] = text_indices
    is_mostly_duplicate = (
        2 * np.bincount(group_text_indices, ends - starts, len(text_lengths))
        > text_lengths
    )
    return ((ends - starts)[group] >= min_words) | is_mostly_duplicate[text_indices]


def _flatten_spans(
    rows: pa.RecordBatch, word_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each span's text index, first word index within the batch, and word count."""
    text_indices = counts_to_row_indices(
        rows["places"].value_lengths().fill_null(0).to_numpy()
    )
    word, n_words = (
        rows["places"].flatten().field(name) for name in ("word", "n_words")
    )
    return (
        text_indices,
        word_offsets[text_indices] + word.to_numpy(),
        n_words.to_numpy(),
    )


def _extract_words_and_spans(
    rows: pa.RecordBatch,
) -> tuple[Words, tuple[np.ndarray, ...]]:
    words = Words.of(rows["text"])
    return words, _flatten_spans(rows, words.offsets)


def _spans_between(boundaries: np.ndarray) -> np.ndarray:
    """Pack the start and word count of each span between adjacent boundaries into one integer."""
    return boundaries[:-1] << 32 | np.diff(boundaries)


def _band_keys(
    shingles: np.ndarray, counts: np.ndarray, matching: MatchSettings
) -> pa.Array:
    """Compute one LSH key per band of each shingle set's MinHash signature."""
    n_bands, n_rows = tune_bands(matching.threshold, matching.recall, matching.n_hashes)
    # Multiplying well-mixed hashes by an odd number permutes them.
    permutations = (splitmix64(np.arange(n_bands * n_rows)) | 1).reshape(
        n_bands, n_rows
    )
    set_starts = counts_to_offsets(counts)[:-1]
    keys = np.zeros((n_bands, len(counts)), np.uint64)
    for key, multipliers in zip(keys, permutations):
        for multiplier in multipliers:
            key[:] = splitmix64(
                key ^ np.minimum.reduceat(shingles * multiplier, set_starts)
            )
    return make_list_array(keys.T.ravel().view(np.int64), np.full(len(counts), n_bands))


def _group_runs_by_minimizer(
    words: Words, matching: MatchSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive runs that share a minimizer (the window with the smallest hash).

    Returns each group's first word index, word count and minimizer hash.
    """
    run_starts = ranges(
        words.offsets[:-1], (np.diff(words.offsets) - matching.run_words + 1).clip(0)
    )
    if not len(run_starts):
        return run_starts, run_starts, run_starts
    width = min(matching.window_words, matching.run_words)
    hashes = words.digests(np.arange(len(words.starts) - width + 1), width)
    minimizer_starts = (
        run_starts
        + sliding_window_view(hashes, matching.run_words - width + 1).argmin(axis=1)[
            run_starts
        ]
    )
    group_starts = np.flatnonzero(np.diff(minimizer_starts, prepend=-1))
    n_runs = np.diff(group_starts, append=len(run_starts))
    return (
        run_starts[group_starts],
        n_runs + matching.run_words - 1,
        hashes[minimizer_starts[group_starts]],
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge closed intervals that overlap or share an endpoint."""
    # With starts and ends sorted independently, a gap occurs where all earlier intervals have ended.
    starts, ends = np.sort(starts), np.sort(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > ends[:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]
