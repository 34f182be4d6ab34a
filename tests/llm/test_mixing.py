from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.llm.test_token_counts import WORD_ENDS, load_reference_tokenizer
from tillroll.llm.mixing import (
    Marginal,
    TemperedTarget,
    calibrate_sampling_rates,
    fit_mixture,
)
from tillroll.llm.queries import balanced_mixture, mixed_documents
from tillroll.llm.raking import ArrayCells, TableCells, fit_rates

TWO_BY_TWO = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
HALVES = np.array([0.5, 0.5])


def compute_token_shares(rows, column: str, weight_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += (row.n_tokens or 0) * weight_fn(row)
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_sample_matches_all_target_marginals_on_skewed_corpus(spark):
    docs = with_conflicting_columns(
        spark.range(40_000).selectExpr(
            "id AS doc_id",
            "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
            "CASE WHEN id % 7 < 2 + id % 10 / 3 THEN 'pl' WHEN id % 7 < 6 THEN 'en' END AS lang",
            "CAST(id % 3 AS STRING) AS topic",
            "nullif(id % 97, 0) * (1 + id % 3) AS n_tokens",
        )
    )
    targets = {
        "source": {"web": 0.4, "books": 0.45, None: 0.15},
        "lang": {"pl": 0.5, "en": 0.5, None: 0},
        "topic": dict.fromkeys("012", 1 / 3),
    }
    marginals = [
        Marginal(col("source"), targets["source"]),
        Marginal(col("lang"), {"pl": 3, "en": 3, "absent": 4}),
        Marginal(col("topic"), TemperedTarget(0)),
    ]
    mixture = fit_mixture(docs, col("n_tokens"), marginals, token_share=0.3)
    rows = mixture.draw(
        docs.withColumn("selected", lit("stale")), col("doc_id")
    ).collect()
    total_tokens = sum(row.n_tokens or 0 for row in rows)
    assert mixture.expected_tokens == pytest.approx(0.3 * total_tokens, 1e-4)
    for column, target in targets.items():
        assert compute_token_shares(
            rows, column, lambda row: row.probability
        ) == pytest.approx(target, abs=1e-4)
        assert compute_token_shares(
            rows, column, lambda row: row.selected
        ) == pytest.approx(target, abs=0.015)
    sample_df = mixture.sample(docs.repartition(5), col("doc_id"))
    assert sample_df.columns == docs.columns
    assert_same_rows(sample_df, [row[:-2] for row in rows if row.selected])


def test_mixed_documents_tempers_source_language_and_topic_shares(spark, medium_dir):
    rows = mixed_documents(spark, medium_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_dir, "documents")
    }
    encodings = load_reference_tokenizer(WORD_ENDS).encode_batch(
        [texts[row.doc_id] for row in rows], False, False
    )
    assert [row.n_tokens for row in rows] == [len(encoding) for encoding in encodings]
    assert max(compute_token_shares(rows, "topic", lambda _: 1).values()) < 0.5
    for column, exponent in [("source", 0.5), ("lang", 0.7), ("topic", 0.9)]:
        weights = {
            v: share**exponent
            for v, share in compute_token_shares(rows, column, lambda _: 1).items()
        }
        target = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_token_shares(
            rows, column, lambda row: row.probability
        ) == pytest.approx(target, abs=1e-4)


@pytest.mark.parametrize(
    ("n_sources", "n_langs", "n_topics"), [(5000, 1, 1), (1, 250, 50)]
)
def test_equal_sized_categories_get_equal_rates_at_high_cardinality(
    spark, n_sources, n_langs, n_topics
):
    docs = spark.range(5000).selectExpr(
        "id", f"nullif(id % {n_sources}, 7) AS source", f"id % {n_langs} AS lang"
    )
    mixture = balanced_mixture(docs, lit(100), col("id") % n_topics)
    actual = [row.probability for row in mixture.draw(docs, col("id")).collect()]
    assert (len(actual), min(actual), max(actual)) == pytest.approx((5000, 0.6, 0.6))


def test_distributed_and_in_memory_fits_give_same_rates(
    spark, monkeypatch, as_if_large
):
    rows = [
        ("a", "x", 400),
        ("a", "y", 400),
        (None, "x", 100),
        (None, "y", 100),
        ("b", "x", 0),
    ]
    docs = spark.createDataFrame(rows, "source string, lang string, n int").coalesce(1)
    marginals = [
        Marginal(col("source"), TemperedTarget(0.5)),
        Marginal(col("lang"), {"x": 3, None: 2}),
    ]
    for max_cells in (5, 4):
        monkeypatch.setattr("tillroll.llm.mixing.MAX_CELLS", max_cells)
        mixture = fit_mixture(docs, col("n"), marginals, token_share=0.3)
        actual = {
            row[:3]: row.probability for row in mixture.draw(docs, col("n")).collect()
        }
        assert actual == pytest.approx(dict(zip(rows, [0.3, 0.2, 0.6, 0.4, 0])))
        assert (mixture.expected_tokens, mixture.error) == pytest.approx((300, 0))


@pytest.mark.parametrize("max_cells", [3, 2])
def test_rare_tempered_category_is_fully_sampled_and_budget_is_met(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr("tillroll.llm.mixing.MAX_CELLS", max_cells)
    rows = [("a", "en", 160_000), ("b", "en", 90_000), (None, "en", 100)]
    docs = spark.createDataFrame(rows, "source string, lang string, n int").coalesce(1)
    mixture = balanced_mixture(docs, col("n"), lit("general"))
    assert mixture.expected_tokens / 250_100 == pytest.approx(0.6)
    remaining_budget = 0.6 * 250_100 - 100
    sampled_tokens = {
        row.source: row.n * row.probability
        for row in mixture.draw(docs, docs.n).collect()
    }
    assert sampled_tokens == pytest.approx(
        {"a": remaining_budget * 4 / 7, "b": remaining_budget * 3 / 7, None: 100}
    )


def test_conflicting_tempered_targets_still_meet_budget(spark, caplog):
    rows = [("a", "en", 9000), ("b", "pl", 3000), ("c", "en", 10), ("c", "de", 1)]
    docs = spark.createDataFrame(rows, "source string, lang string, n int").coalesce(1)
    mixture = balanced_mixture(docs, col("n"), lit("general"))
    sampled_tokens = [
        row.n * row.probability for row in mixture.draw(docs, docs.n).collect()
    ]
    assert (
        sum(sampled_tokens) / 12_011 == pytest.approx(0.6, 1e-5)
        and "contradict" in caplog.text
    )


def test_logs_when_explicit_weights_shrink_sample(spark, caplog):
    docs = spark.createDataFrame(
        [("a", 990), ("b", 10)], "source string, n int"
    ).coalesce(1)
    fit_mixture(
        docs, docs.n, [Marginal(docs.source, {"a": 1, "b": 1})], token_share=0.5
    )
    assert "only 20 of the 500 tokens" in caplog.text


def test_raking_preserves_corpus_odds_ratio():
    available_tokens = np.array([400.0, 100, 100, 100])
    sampled_tokens = available_tokens * calibrate_sampling_rates(
        available_tokens, TWO_BY_TWO, [HALVES, HALVES], budget=60
    )
    assert sampled_tokens == pytest.approx([20, 10, 10, 20], 1e-4)


def test_rare_category_shrinks_sample_instead_of_being_oversampled():
    available_tokens = np.array([400.0, 400, 10, 90])
    rates = calibrate_sampling_rates(
        available_tokens, TWO_BY_TWO, [HALVES, HALVES], budget=800
    )
    assert rates.max() <= 1 and available_tokens * rates == pytest.approx(
        [90, 10, 10, 90], abs=2
    )


@pytest.mark.parametrize(
    ("rows", "probabilities", "error"),
    [
        ([], [], 0),
        ([(None, None, None), ("a", "a", -5)], [0, 0], 0),
        ([("z", "z", 5)] * 2, [0, 0], 0),
        ([("a", "a", 10), ("b", "b", 10)], [0.25, 0.75], 0.25),
    ],
)
def test_handles_empty_corpora_and_conflicting_targets(
    spark, rows, probabilities, error
):
    docs = spark.createDataFrame(rows, "source string, lang string, n int").coalesce(1)
    marginals = [
        Marginal(col("source"), {"a": 1, "b": 1}),
        Marginal(col("lang"), {"a": 1, "b": 3}),
    ]
    mixture = fit_mixture(docs, col("n"), marginals, token_share=0.5)
    actual = [row.probability for row in mixture.draw(docs, lit(None)).collect()]
    assert [*actual, mixture.error] == pytest.approx([*probabilities, error])


def test_rates_match_reference_raking_loop(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 1000, (4, 3, 5)) * np.array([1, 2, 4, 30])[:, None, None]
    rows = [(*cell, int(tokens[cell])) for cell in np.ndindex(tokens.shape)]
    docs = spark.createDataFrame(
        rows, "source int, lang int, topic int, n long"
    ).coalesce(2)
    exponents = {"source": 0.5, "lang": 0.7, "topic": 0}
    marginals = [
        Marginal(col(name), TemperedTarget(exponent))
        for name, exponent in exponents.items()
    ]
    result_df = fit_mixture(docs, col("n"), marginals, token_share=0.1).draw(
        docs, col("n")
    )

    fitted = tokens.astype(float)
    for _ in range(100):
        for axis, exponent in enumerate(exponents.values()):
            other_axes = tuple({0, 1, 2} - {axis})
            target = tokens.sum(other_axes, keepdims=True) ** exponent
            fitted *= (
                0.1
                * tokens.sum()
                * target
                / target.sum()
                / fitted.sum(other_axes, keepdims=True)
            )
    actual = [row.probability for row in sorted(result_df.collect())]
    assert actual == pytest.approx((fitted / tokens).ravel(), rel=1e-4)


def make_infeasible_cells(seed: int) -> ArrayCells:
    """Build cells whose tempered source and language targets cannot both be met."""
    rng = np.random.default_rng(seed)
    source, topic = np.divmod(np.arange(160), 4)
    available_tokens = rng.lognormal(8, 1.5, 40)[source] * rng.uniform(0.2, 1, 160)
    category_ids = [source, np.minimum(source % 8, 2), topic]
    weights = [
        np.bincount(ids, available_tokens) ** exponent
        for ids, exponent in zip(category_ids, (0.5, 0.7, 0.9))
    ]
    return ArrayCells(
        available_tokens, category_ids, [weight / weight.sum() for weight in weights]
    )


@pytest.mark.parametrize("may_shrink", [False, True])
@pytest.mark.parametrize("token_share", [1e-7, 0.02, 0.6])
def test_early_stopping_does_not_change_rates(monkeypatch, token_share, may_shrink):
    def compute_rates(cells: ArrayCells) -> np.ndarray:
        return fit_rates(cells, token_share * cells.available.sum(), may_shrink).rates

    tables = [make_infeasible_cells(seed) for seed in range(4)]
    early_stop_rates = [compute_rates(cells) for cells in tables]
    monkeypatch.setattr("tillroll.llm.raking._STALLED", 0)
    for cells, actual in zip(tables, early_stop_rates):
        assert actual == pytest.approx(compute_rates(cells), abs=1e-6 * token_share)


def test_raking_stops_early_on_conflicting_targets(monkeypatch):
    budgets, original_swept = [], ArrayCells.swept
    monkeypatch.setattr(
        ArrayCells,
        "swept",
        lambda cells, b: budgets.append(b) or original_swept(cells, b),
    )
    cells = make_infeasible_cells(0)
    budget = 0.02 * cells.available.sum()
    assert fit_rates(cells, budget).misses(budget)[1] > 0.01
    assert len(budgets) <= 30


def test_drift_includes_above_cap_and_tiny_weights_in_memory_and_in_spark(spark):
    rows = [
        (8.0, 8.0, 4.0),
        (9.0, 4.0, 8.0),
        (7.0, 1e-90, 1e-10),
        (5.0, 0.5, 0.5),
        (3.0, 0.0, 0.0),
    ]
    tokens, previous_weights, weights = map(np.array, zip(*rows))
    cells_df = spark.createDataFrame(
        rows, "tokens double, earlier double, weight double"
    )
    array_cells = ArrayCells(tokens, [], [], weights, 1.0, previous_weights)
    actual = [
        cells.drift(4) for cells in (array_cells, TableCells(cells_df, range(0), 1.0))
    ]
    assert actual == pytest.approx([8 * (1 - 4 / 16) + 7] * 2)
