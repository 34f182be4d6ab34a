import random
import re
import shutil
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_words,
    read_table_rows,
)
from tillroll.llm import spreading
from tillroll.llm.fluency import FluencyModel, count_grams
from tillroll.llm.quality import (
    estimate_prior,
    fit_quality,
    filter_by_quality,
    minimise_risk,
)
from tillroll.llm.queries import quality_scores, trusted_documents
from tillroll.llm.shingles import Words
from tillroll.llm.tables import read_table


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return by_id(quality_scores(spark, medium_dir))


def test_classifies_held_out_documents_of_both_classes(scores, medium_dir):
    assert scores.keys() == {
        doc["doc_id"] for doc in read_table_rows(medium_dir, "documents")
    }
    for doc_id, row in scores.items():
        assert (row.held_out, row.predicted) == (is_held_out(doc_id), row.score >= 0.3)
    labels = [
        label
        for label in read_table_rows(medium_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    for quality, min_recall in [(1, 0.98), (0, 0.85)]:
        predictions = [
            scores[row["doc_id"]].predicted
            for row in labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)


def test_held_out_and_negative_labels_do_not_affect_scores(
    spark, scores, medium_dir, tmp_path
):
    labels = [
        (
            {**label, "quality": 1 - label["quality"]}
            if is_held_out(label["doc_id"])
            else label
        )
        for label in read_table_rows(medium_dir, "labels")
        if label["quality"] or is_held_out(label["doc_id"])
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert by_id(quality_scores(spark, str(tmp_path))) == scores


def test_random_letters_and_shuffled_words_score_below_their_originals(
    spark, medium_dir
):
    docs = read_table(spark, medium_dir, "documents")
    model, _ = fit_quality(docs, trusted_documents(spark, medium_dir))
    positive_ids = {
        row["doc_id"] for row in read_table_rows(medium_dir, "labels") if row["quality"]
    }
    texts = [
        row.text
        for row in docs.collect()
        if row.doc_id in positive_ids and is_held_out(row.doc_id)
    ]
    # Corrupt high-quality texts to create synthetic negatives.
    rng = random.Random(1)
    garbled = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), t) for t in texts
    ]
    shuffled = [" ".join(rng.sample(text.split(), len(text.split()))) for text in texts]
    scores_df = create_documents_df(spark, texts + garbled + shuffled).select(
        model.score(col("text"))
    )
    original_scores, *corrupted_scores = np.reshape(scores_df.collect(), (3, -1))
    assert all((scores < original_scores).mean() > 0.95 for scores in corrupted_scores)

    # Corrupted texts are rejected when they are part of the unlabelled training corpus.
    corrupted_df = create_documents_df(
        spark, [(None, text) for text in garbled + shuffled]
    )
    corpus_df = docs.unionByName(corrupted_df, allowMissingColumns=True)
    actual = fit_quality(corpus_df, trusted_documents(spark, medium_dir))[1].collect()
    assert np.mean([row.score < 0.3 for row in actual if row.doc_id is None]) > 0.9
    assert (
        np.mean([row.score >= 0.3 for row in actual if row.doc_id in positive_ids])
        > 0.98
    )


@pytest.mark.parametrize("broadcast_ids", [spreading.BROADCAST_IDS, 0])
def test_counts_ngrams_of_every_trusted_text(
    spark, as_if_large, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(spreading, "BROADCAST_IDS", broadcast_ids)
    # Synthetic test texts.
    rng = random.Random(2)
    rows = [(doc_id, " ".join(random_words(rng, 4))) for doc_id in range(13_000)]
    trusted_rows = [*rows[:12_000], rows[0], (1, "another text of one ID"), (2, None)]
    docs = create_documents_df(
        spark, [*trusted_rows, *rows[12_000:], (None, "a text without an ID")]
    )
    trusted_df = create_documents_df(
        spark, [(doc_id, None) for doc_id in [*range(12_000), 5, -1, None]]
    )
    model, _ = fit_quality(docs, trusted_df)
    texts = [text or "" for _, text in trusted_rows]
    trigram_counts, _, word_boundary_counts, _, _ = model.fluency.counts
    assert trigram_counts.sum() == sum(len(text.encode()[2:]) for text in texts)
    assert word_boundary_counts.sum() == sum(len(text.split()[1:]) for text in texts)
    assert np.array_equal(
        np.concatenate(model.fluency.counts), count_grams(pa.array(texts))
    )


def test_baseline_surprisal_matches_mean_computed_from_individual_texts(spark):
    # Synthetic test texts.
    rng = random.Random(3)
    texts = [
        " ".join(random_words(rng, rng.randrange(60))) for _ in range(300)
    ] + EDGE_CASE_TEXTS[1:]
    fluency = FluencyModel.fit(create_documents_df(spark, texts).select("text"))
    total_bits, ngram_counts = fluency._surprise(
        pa.array(texts), Words.of(pa.array(texts))
    ).sum(axis=2)
    assert fluency.usual == pytest.approx(total_bits / ngram_counts, abs=1e-6)


def test_fit_on_aggregated_counts_minimises_per_document_risk():
    rng = np.random.default_rng(0)
    features = np.array([[1, a, b, c] for a, b, c in np.ndindex(2, 2, 2)], np.float32)
    positive_probs, negative_probs = rng.dirichlet(np.full(8, 3), 2)
    trusted = rng.choice(8, 30_000, p=positive_probs)
    corpus = rng.choice(8, 90_000, p=0.6 * positive_probs + 0.4 * negative_probs)

    def compute_risk(weights: np.ndarray) -> float:
        def compute_loss(docs: np.ndarray, label: int) -> float:
            return np.log1p(np.exp(-label * features[docs] @ weights)).mean()

        return 0.6 * compute_loss(trusted, 1) + max(
            0, compute_loss(corpus, -1) - 0.6 * compute_loss(trusted, -1)
        )

    weights = minimise_risk(
        features, np.bincount(trusted), np.bincount(corpus), 0.6
    ).astype(float)
    assert all(
        compute_risk(weights) < compute_risk(weights + step)
        for step in rng.normal(0, 0.05, (30, 4))
    )


@pytest.mark.parametrize("prior", [0.2, 0.7])
def test_recovers_prior_and_posteriors_of_known_mixture(prior):
    features = np.array([[1, 0, 0], [1, 1, 0], [1, 1, 1]], np.float32)
    positive_probs = np.array([0.6, 0.4, 0])
    negative_probs = np.array([0, 0.3, 0.7])
    corpus_probs = prior * positive_probs + (1 - prior) * negative_probs
    assert estimate_prior(
        features, 1e4 * positive_probs, 1e6 * corpus_probs
    ) == pytest.approx(prior)
    weights = minimise_risk(features, 1e4 * positive_probs, 1e6 * corpus_probs, prior)
    assert 1 / (1 + np.exp(-features @ weights)) == pytest.approx(
        prior * positive_probs / corpus_probs, abs=0.02
    )


def test_overestimated_prior_does_not_make_risk_negative():
    features = np.array([[1, 0], [1, 1]], np.float32)
    positive = np.array([1000, 0])
    unlabelled = np.array([500, 500])
    logits = features @ minimise_risk(features, positive, unlabelled, prior=0.8)
    assert (unlabelled - 0.8 * positive) / 1000 @ np.logaddexp(0, logits) > -0.01


def test_scoring_handles_edge_case_rows_and_uses_full_text(spark, medium_dir):
    positive_ids = {
        label["doc_id"]
        for label in read_table_rows(medium_dir, "labels")
        if label["quality"]
    }
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(medium_dir, "documents")
    ]
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [*positive_ids, *positive_ids, None, -1]],
        "doc_id long",
    )
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS]
    model, scores_df = fit_quality(
        create_documents_df(spark, rows + edge_case_rows), trusted_df, fluency_rows=200
    )
    actual = (
        create_documents_df(spark, edge_case_rows)
        .select(model.score(col("text")))
        .collect()
    )
    assert_same_rows(scores_df.where("doc_id IS NULL").select("score"), actual)
    assert actual[0] == actual[1] and all(0 <= score <= 1 for (score,) in actual)

    clean_text = next(
        text for doc_id, text in rows if doc_id in positive_ids and len(text) > 2000
    )
    # Append synthetic spam to a high-quality text.
    docs = create_documents_df(
        spark,
        [(1, clean_text), (1, clean_text), (2, clean_text + " BUY!!! NOW$$$" * 50_000)],
    )
    assert (
        filter_by_quality(docs, model, 0.3).collect()
        == docs.where("doc_id = 1").collect()
    )


@pytest.mark.parametrize("texts", [[], ["nothing is trusted"]])
def test_score_defaults_to_one_half_without_trusted_documents(spark, texts):
    model, _ = fit_quality(
        create_documents_df(spark, texts), create_documents_df(spark, [])
    )
    assert (
        create_documents_df(spark, ["a"]).select(model.score(col("text"))).first()[0]
        == 0.5
    )
