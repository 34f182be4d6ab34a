import random
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    apply_random_edits,
    random_words,
    shingles,
    brute_force_jaccard_components,
)
from tests.planning import get_physical_plan
from tillroll.definitions import load_sql_definition
from tillroll.llm import linking
from tillroll.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    sketch_texts,
)
from tillroll.llm.parity import bit_sketches, hamming_distances
from tillroll.llm.queries import similar_documents

HASH_SETS = st.sets(st.integers(0, 2**64 - 1), max_size=40)


def make_edge_case_texts() -> list[str | None]:
    """Generate near-threshold duplicates, chains, shared boilerplate and band-boundary sizes."""
    rng = random.Random(3)
    texts = []
    for size in (4, 9, 33, 66, 130, 260):
        original = random_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 30))
            for _ in range(25)
        ]
        texts += [
            original[: size - n_dropped]
            for n_dropped in range(0, size // 3, 1 + size // 20)
        ]
    chain = random_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 4)]
    boilerplate = random_words(rng, 90)
    texts += [boilerplate + random_words(rng, rng.randint(1, 30)) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randint(1, 9)) for _ in range(40)]
    long_doc = random_words(rng, 40_000)
    corpus = [
        " ".join(words)
        for words in (
            *texts,
            long_doc,
            apply_random_edits(rng, long_doc, 200),
            long_doc[:20_000],
        )
    ]
    corpus += [
        corpus[0].upper(),
        corpus[40].replace(" ", "\n\t"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(("n_words", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(
    spark, as_if_large, monkeypatch, n_words, percent
):
    monkeypatch.setattr(linking, "BLOCK_SETS", 7)
    texts = make_edge_case_texts()
    shingle_sets = {n: shingles(text, n_words) for n, text in enumerate(texts)}
    components = brute_force_jaccard_components(shingle_sets, percent)
    exact_groups = brute_force_jaccard_components(shingle_sets, 100)
    actual = jaccard_components(
        create_documents_df(spark, texts), n_words, percent / 100
    )
    assert_same_rows(
        actual,
        [
            (n, len(shingle_sets[n]), components[n], exact_groups[n])
            for n in shingle_sets
        ],
    )


def test_skewed_duplicates_get_component_via_broadcast_join(spark, as_if_large):
    rng = random.Random(5)
    original = random_words(rng, 200)
    near_duplicates = [apply_random_edits(rng, original, 1) for _ in range(40)]
    unrelated = [random_words(rng, 50) for _ in range(9)]
    texts = [
        " ".join(words) for words in (*near_duplicates, *[original] * 60, *unrelated)
    ]
    actual = jaccard_components(create_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(actual)
    assert_same_rows(actual, [(n, 0 if n < 100 else n) for n in range(len(texts))])


def test_job_matches_sql_definition(spark, small_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(load_sql_definition("similar_documents")).fetchall()
    assert_same_rows(similar_documents(spark, small_dir), expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        (7, "a b c d e"),
        (3, "a b c d"),
        (9, "a b c"),
        (9, "a b c"),
        (4, "short"),
        (4, "the longer text"),
        (5, None),
        (6, None),
        (None, "a b c d"),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs, shingle_words=1, threshold=0.8)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[n] for n in (1, 2, 5, 6, 7, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert by_id(jaccard_components(create_documents_df(spark, []))) == {}


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(create_documents_df(spark, ["a"]), threshold=0)


@given(HASH_SETS, HASH_SETS, HASH_SETS, st.integers(1, 4))
def test_hamming_distance_never_exceeds_the_symmetric_difference(
    shared, left_extra, right_extra, n_words
):
    left = shared | left_extra
    right = shared | right_extra
    hashes = np.array([*left, *right], np.uint64)
    counts = np.array([len(left), len(right)])
    sketches = bit_sketches(hashes, counts, n_words)
    assert hamming_distances(sketches[0], sketches[1:])[0] <= len(left ^ right)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 300), st.sampled_from([30, 50, 80, 90, 100]), st.randoms())
def test_shared_join_keys_exceed_drop_limit_at_threshold(n_shared, percent, rng):
    n_differing = n_shared * (100 - percent) // percent
    words = [f"{rng.random()}-{n}" for n in range(n_shared + n_differing)]
    split = rng.randint(0, n_differing)
    texts = pa.array([" ".join(words[: split + n_shared]), " ".join(words[split:])])
    left_bands, right_bands = (
        row["bands"] for row in sketch_texts(1, Fraction(percent, 100), texts).tolist()
    )
    assert any(
        len({*a["keys"]} & {*b["keys"]}) > max(a["spare"], b["spare"], 0)
        for a in left_bands
        for b in right_bands
    )
