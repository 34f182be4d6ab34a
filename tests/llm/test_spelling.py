"""Tests for spelling variant detection. All misspelt words are synthetic."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tillroll.llm.letter_tree import LetterTree, LetterBitPlanes, to_code_points
from tillroll.llm.spelling import TreeSettings, letter_runs, spelling_variants

SMALL_CELLS = TreeSettings(sample_letters=2500, cell_letters=600)


def is_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit(word, other)] for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    corrections = {
        word: target
        for word, target in top_neighbour.items()
        if target and counts[target] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in counts.items()
    ]


def create_occurrences_df(spark, counts: dict):
    table = pa.table(
        {"word": pa.array(counts, "string"), "n": pa.array(counts.values(), "int64")}
    )
    counts_df = spark.createDataFrame(table).coalesce(2)
    return with_conflicting_columns(
        counts_df.withColumn("form", explode(sequence(lit(1), "n")))
    )


@pytest.mark.parametrize("settings", [TreeSettings(), SMALL_CELLS])
def test_variants_match_brute_force(spark, as_if_large, settings):
    rng = random.Random(1)
    words = ["".join(rng.choices("aabbcé🌿", k=rng.randint(4, 8))) for _ in range(800)]
    # Overflow a cell with anagrams. Their letter counts are equal, so no plane can split them.
    words += ["".join(letters) for letters in permutations("aabbcé")]
    counts = {word: rng.choice([1, 1, 2, 5, 5, 25, 125, 625]) for word in words}
    actual = spelling_variants(
        create_occurrences_df(spark, counts), 1, 1, settings=settings
    )
    expected = brute_force_variants(counts)
    assert (
        sum(correction not in (None, root) for _, correction, root, *_ in expected) > 20
    )
    assert_same_rows(actual, expected)


def test_handles_ties_correction_chains_and_edge_case_words(spark):
    long_word = "ab" * 3000
    chain = {"zzzzzz"[:k] + "qqqqqq"[k:]: 5 ** (k + 1) for k in range(6)}
    counts = {
        "colour": 5,
        "colours": 25,
        "colouR": 25,
        "cloour": 99,
        "dolours": 124,
        **chain,
    }
    counts |= {long_word: 25, long_word[1:]: 5, long_word[:-1] + "c": 6}
    ignored_counts = {None: 9, "": 9, "color": 999, "kolour": 4}
    actual = spelling_variants(
        create_occurrences_df(spark, counts | ignored_counts)
    ).collect()
    assert_same_rows(actual, brute_force_variants(counts))
    assert ("colour", "colouR", "colouR", 5, 2, 25) in actual
    assert ("qqqqqq", "zqqqqq", "zzzzzq", 5, 1, 25) in actual


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    assert (
        spelling_variants(letter_runs(create_documents_df(spark, []))).collect() == []
    )
    with pytest.raises(ValueError, match="dominance"):
        spelling_variants(create_occurrences_df(spark, {}), dominance=1)


def test_letter_runs_are_maximal_and_only_ascii_is_lowercased(spark):
    texts = [
        *EDGE_CASE_TEXTS[:3],
        (None, "ÉCOLE-Straße x łÓDKA2go"),
        (7, " " * 100_000 + "End"),
    ]
    expected = [
        (None, "École"),
        (None, "straße"),
        (None, "Ódka"),
        (7, "end"),
        (7, "end"),
    ]
    assert_same_rows(
        letter_runs(create_documents_df(spark, [*texts, texts[-1]]), 3), expected
    )


def test_range_search_matches_brute_force_letter_count_distance():
    rng = random.Random(2)
    spellings = sorted(
        {"".join(sorted(rng.choices("abcdefg", k=7))) for _ in range(900)}
    )
    words = to_code_points(pa.array(spellings), 7)
    points = LetterBitPlanes.of(words).points(words)
    tree = LetterTree.grow(points)
    query_ids, leaf_ids = tree.search(points, gains=1, losses=1)
    letter_counts = np.array(
        [[word.count(letter) for letter in "abcdefg"] for word in spellings]
    )
    is_in_range = abs(letter_counts[:, None] - letter_counts).sum(axis=2) <= 2
    assert sorted(zip(query_ids, tree.point[leaf_ids])) == sorted(
        zip(*np.nonzero(is_in_range))
    )

    planes = LetterBitPlanes.of(words[:40])
    partition_tree = LetterTree.grow(
        planes.points(words[:40]), leaf_points=4, tight=False
    )
    query_ids, leaf_ids = partition_tree.search(planes.points(words), gains=0, losses=0)
    assert sorted(query_ids) == list(range(len(words))) and len(set(leaf_ids)) >= 10
