import random
import re
from collections import defaultdict
from itertools import accumulate, combinations, groupby

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    apply_random_edits,
    random_words,
    shingles,
    reference_components,
    read_table_rows,
)
from tillroll.llm.passage_units import tune_bands
from tillroll.llm.passages import remove_shared_passages, find_shared_passages
from tillroll.llm.queries import deduplicated_documents

WORD = re.compile(r"[^ \t-\r]+")


def reference_split_text(text: str) -> tuple[list[range], list[range]]:
    """Return two lists of word ranges: the paragraphs, and the lines plus the full text."""
    word_counts = [
        count for line in text.split("\n") if (count := len(WORD.findall(line)))
    ]
    lines = [
        range(end - count, end)
        for count, end in zip(word_counts, accumulate(word_counts))
    ]
    paragraphs = []
    for is_long, run in groupby(lines, lambda line: len(line) >= 20):
        run = list(run)
        paragraphs += run if is_long else [range(run[0].start, run[-1].stop)]
    return paragraphs, lines + [range(sum(word_counts))] * bool(word_counts)


def reference_matches(texts: dict[int, str]) -> dict[int, list[tuple[range, bool]]]:
    """Return each document's shared word ranges, each flagged if it is a duplicate.

    Checks every 51-word window and every pair of paragraphs with a common shingle.
    """
    occurrences, shingle_sets = defaultdict(list), {}
    for doc_id, text in texts.items():
        words, (paragraphs, other_spans) = tuple(
            text.encode().lower().split()
        ), reference_split_text(text)
        for span in paragraphs + other_spans:
            key = b" ".join(words[span.start : span.stop]).decode()
            occurrences[key].append((doc_id, span))
            shingle_sets |= {key: shingles(key, 5)} if span in paragraphs else {}
        for start in range(len(words) - 50):
            occurrences[words[start : start + 51]].append(
                (doc_id, range(start, start + 51))
            )
    inverted_index = defaultdict(list)
    for key, shingle_set in shingle_sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(key)
    pairs = {pair for keys in inverted_index.values() for pair in combinations(keys, 2)}
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    for key, root in reference_components(shingle_sets, edges).items():
        if key != root:
            occurrences[root] += occurrences.pop(key)
    matches = defaultdict(list)
    for locations in occurrences.values():
        if len(doc_ids := {doc_id for doc_id, _ in locations}) > 1:
            for doc_id, span in locations:
                matches[doc_id].append((span, doc_id > min(doc_ids)))
    return matches


def reference_remove_passages(texts: dict[int, str]) -> list[tuple]:
    def group_consecutive(numbers: set[int]) -> list[list[int]]:
        runs = groupby(enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0])
        return [[number for _, number in run] for _, run in runs]

    def to_char_offsets(word_spans: list[range]) -> set[int]:
        return {
            offset
            for span in word_spans
            for offset in range(words[span[0]][0], words[span[-1]][1])
        }

    rows, matches = [], reference_matches(texts)
    for doc_id, text in texts.items():
        words = [word.span() for word in WORD.finditer(text)]
        duplicate_spans = [
            span for span, is_duplicate in matches[doc_id] if is_duplicate
        ]
        words_to_remove = {word for span in duplicate_spans for word in span}
        if 2 * len(words_to_remove) <= len(words):
            words_to_remove = {
                word
                for run in group_consecutive(words_to_remove)
                if len(run) >= 20
                for word in run
            }
        removed_offsets = to_char_offsets(
            [span for span in duplicate_spans if span[0] in words_to_remove]
        )
        cleaned_text = "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        removed_spans = [
            (run[0], run[-1] + 1) for run in group_consecutive(removed_offsets)
        ]
        rows.append(
            (
                doc_id,
                cleaned_text,
                removed_spans,
                len(removed_offsets),
                len(to_char_offsets([span for span, _ in matches[doc_id]])),
            )
        )
    return rows


def test_near_duplicate_line_removal_matches_reference(spark, as_if_large):
    rng = random.Random(5)
    originals = [
        random_words(rng, rng.randint(15, 120) // rng.choice([1, 1, 5]))
        for _ in range(40)
    ]
    texts = [
        "\n".join(
            " ".join(apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3)))
            for _ in range(6)
        )
        for _ in range(70)
    ]
    expected = reference_remove_passages(dict(enumerate(texts)))
    assert (
        sum(
            0 < removed_chars < shared_chars
            for *_, removed_chars, shared_chars in expected
        )
        > 20
    )
    assert_same_rows(
        remove_shared_passages(create_documents_df(spark, texts)), expected
    )


def test_sample_corpus_deduplication_matches_reference(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(small_dir, "documents")
    }
    assert_same_rows(
        deduplicated_documents(spark, small_dir), reference_remove_passages(texts)
    )


def test_removes_line_wrapped_duplicate_but_only_reports_single_short_line(spark):
    def make_wrapped_text(edit_positions: range) -> str:
        words = [
            f"own{edit_positions.step}" if i in edit_positions else word
            for i, word in enumerate(original)
        ]
        return "\n".join(
            " ".join(words[start : start + 12]) for start in range(0, 720, 12)
        )

    rng = random.Random(9)
    original = random_words(rng, 720)
    text_with_quote = f"{' '.join(random_words(rng, 30))}\n{' '.join(original[:12])}"
    texts = [
        make_wrapped_text(range(0)),
        make_wrapped_text(range(5, 720, 90)),
        make_wrapped_text(range(6, 720, 36)),
        text_with_quote,
    ]
    actual = by_id(remove_shared_passages(create_documents_df(spark, texts)))
    assert (actual[0].text, actual[1].text, actual[3].text) == (
        texts[0],
        "",
        text_with_quote,
    )
    # Twenty edits put the second copy below the similarity threshold, so its edited lines are kept.
    assert actual[2].text.split() == " ".join(texts[2].split("\n")[::3]).split()
    shared_df = find_shared_passages(create_documents_df(spark, texts)).where(
        "doc_id = 3"
    )
    assert_same_rows(shared_df, [(3, 30, 12, True)])


def test_removes_embedded_duplicate_passages_and_preserves_other_text(spark):
    rng = random.Random(6)

    def add_context(passage: list[str], prefix_words: int = 90) -> str:
        return " ".join(
            ["😀", *random_words(rng, prefix_words), *passage, *random_words(rng, 80)]
        )

    passages = [random_words(rng, 51) for _ in range(10)]
    quotation = random_words(rng, 39)
    repeated_passage = random_words(rng, 60)
    originals = [add_context(passage) for passage in passages]
    clean_texts = [
        add_context(quotation),
        add_context(quotation),
        add_context(repeated_passage * 3),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    duplicates = [add_context(passage).replace(" ", "\n", 100) for passage in passages]
    duplicates.append(add_context(passages[0], prefix_words=30_000))
    texts = originals + clean_texts + duplicates
    actual = by_id(remove_shared_passages(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        has_exact_duplicate = text in EDGE_CASE_TEXTS and bool(text and text.strip())
        assert (row.shared_chars > 0) == (
            text not in clean_texts or has_exact_duplicate
        )
        if text in duplicates:
            ((start, end),) = row.removed
            assert (
                row.text == text[:start] + text[end:]
                and row.removed_chars == end - start
            )
            assert len(text[start:end].split()) == 51
            assert any(
                " ".join(text[start:end].split()) in original for original in originals
            )
        elif has_exact_duplicate and text in texts[:doc_id]:
            end = len(text.rstrip(" "))
            assert (row.text, row.removed, row.removed_chars) == (
                text[end:],
                [(0, end)],
                end,
            )
        else:
            assert (row.text, row.removed, row.removed_chars) == (text, [], 0)


def test_removes_full_extent_of_passages_overlapping_multiple_documents(
    spark, as_if_large
):
    rng = random.Random(8)
    sources = [random_words(rng, 130) for _ in range(12)]
    # All excerpts of a source share words 40 to 90, but their start and end positions vary.
    excerpts = [(n % 12, rng.randint(0, 40), rng.randint(91, 130)) for n in range(72)]
    texts = []
    for doc_id, (source, start, end) in enumerate(excerpts):
        # Unique words prevent a text from matching another as a whole paragraph.
        unique_words = [f"{doc_id}.{k}" for k in range(60)]
        offset = rng.choice([0, 3, 30, 57, 60])
        texts.append(
            " ".join(
                unique_words[:offset]
                + sources[source][start:end]
                + unique_words[offset:]
            )
        )

    def get_shared_text(doc_id: int, other_excerpts: list) -> str:
        source, start, end = excerpts[doc_id]
        spans = [
            range(a, b)
            for other_source, a, b in other_excerpts
            if other_source == source
        ]
        return " ".join(
            sources[source][k] for k in range(start, end) if any(k in s for s in spans)
        )

    expected = []
    for doc_id, text in enumerate(texts):
        removed = get_shared_text(doc_id, excerpts[:doc_id])
        shared = get_shared_text(doc_id, excerpts[:doc_id] + excerpts[doc_id + 1 :])
        expected.append((doc_id, text.replace(removed, ""), len(removed), len(shared)))
    actual = remove_shared_passages(create_documents_df(spark, texts))
    assert_same_rows(actual.drop("removed"), expected)


def test_removes_full_text_duplicates_regardless_of_length(spark):
    cases = [
        ("one two three", "one two three"),
        ("one two three", ""),
        ("One two\nthree", ""),
        ("one two three four", "one two three four"),
        ("menu\nżółw\nmenu", "menu\nżółw\nmenu"),
        ("menu\nżółw\nmenu", ""),
        ("menu\nłoś", "menu\nłoś"),
    ]
    actual = remove_shared_passages(
        create_documents_df(spark, [text for text, _ in cases])
    )
    assert_same_rows(
        actual.select("doc_id", "text"),
        [(doc_id, case[1]) for doc_id, case in enumerate(cases)],
    )


def test_rows_with_duplicate_ids_are_each_cleaned(spark):
    shared = " ".join(random_words(random.Random(7), 25))
    rows = [
        (1, shared),
        (1, shared),
        (2, f"own\n{shared}"),
        (2, f"own\n{shared}"),
        (2, None),
    ]
    actual = remove_shared_passages(create_documents_df(spark, [*rows, (None, shared)]))
    expected = [(1, shared), (1, shared), (2, "own\n"), (2, "own\n"), (2, None)]
    assert_same_rows(actual.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_shared_passages(create_documents_df(spark, [])).collect() == []


def test_tune_bands_picks_strictest_banding_that_meets_recall():
    assert tune_bands(0.8, 0.999, 64) == (14, 4)
    assert tune_bands(1.0, 0.999, 64) == (1, 64)
    with pytest.raises(ValueError, match="recall"):
        tune_bands(0.1, 0.999, 8)
