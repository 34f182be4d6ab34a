"""A positive-unlabelled (PU) quality classifier trained on trusted documents and the corpus.

The corpus is a mixture of positive (high-quality) and negative documents, so the risk on negatives
is the risk on the corpus minus the class prior times the risk on the trusted documents. This
estimate is unbiased but can fall below zero, which leads to overfitting, so it is clamped at zero
as in Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The prior
comes from the best-bin estimator of Garg et al., "Mixture Proportion Estimation and PU Learning"
(2021).

A text's signals are its surface statistics and its fluency under a `FluencyModel` fitted on all
trusted texts. Spark counts the documents per distinct signal vector. The risk depends only on these
counts, so training uses every document without sampling.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    exp,
    get,
    lit,
    xxhash64,
    zip_with,
)

from tillroll.functions.columns import column_named
from tillroll.functions.text import null_to_empty
from tillroll.llm.fluency import FluencyModel
from tillroll.llm.logistic import sigmoid
from tillroll.llm.spreading import broadcast_if_small
from tillroll.llm.text_signals import SIGNAL_BIN_EDGES, signal_levels
from tillroll.sources.workspace import materialize

_TRAINING_STEPS = 1500
_LEARNING_RATE = 0.1
# Ridge penalty strength, expressed as an equivalent number of trusted documents.
_RIDGE_DOCUMENTS = 0.3
_PRIOR_CONFIDENCE = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Logistic quality model with an estimated class prior and a log-odds weight per signal bin."""

    fluency: FluencyModel
    prior: float
    bias: float
    weights: tuple[tuple[float, ...], ...]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        return self.score_of_levels(signal_levels(text, self.fluency))

    def score_of_levels(self, levels: Column) -> Column:
        """Return the probability that a document with these `signal_levels` is high quality."""
        weight_table = array(*(lit(list(bin_weights)) for bin_weights in self.weights))
        terms = zip_with(
            weight_table, levels, lambda bin_weights, level: get(bin_weights, level)
        )
        return 1 / (1 + exp(-aggregate(terms, lit(self.bias), lambda acc, x: acc + x)))


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    fluency_rows: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[QualityModel, DataFrame]:
    """Fit a quality model and score all documents, computing each document's signals only once.

    `trusted` holds the `doc_id` of documents known to be high quality. Returns the model and, per
    input row, its `doc_id`, `score` and `digest` (the xxhash64 of its ID and text). The fluency
    model is fitted on every trusted text, or on `fluency_rows` IDs sampled by hash if specified.

    Null, duplicate and unknown trusted IDs are ignored, while duplicate documents are each counted.
    With no trusted documents, training is skipped and every document scores 0.5.
    """
    texts = docs.select(column_named(id_column), column_named(text_column)).toDF(
        "doc_id", "text"
    )
    corpus_ids = texts.select("doc_id").distinct()
    trusted = materialize(
        corpus_ids.join(trusted.select("doc_id").distinct(), "doc_id")
    )
    fluency_ids = trusted
    if fluency_rows is not None:
        fluency_ids = trusted.orderBy(xxhash64("doc_id"), "doc_id").limit(fluency_rows)
    fluency = FluencyModel.fit(
        texts.join(broadcast_if_small(fluency_ids), "doc_id").select(
            null_to_empty("text")
        )
    )
    levels = signal_levels(col("text"), fluency).alias("levels")
    digest = xxhash64("doc_id", "text").alias("digest")
    doc_signals = materialize(texts.select("doc_id", digest, levels))
    model = _fit_weights(doc_signals, trusted, fluency)
    score = model.score_of_levels(col("levels")).alias("score")
    return model, doc_signals.select("doc_id", score, "digest")


def _fit_weights(
    doc_signals: DataFrame, trusted: DataFrame, fluency: FluencyModel
) -> QualityModel:
    trusted_flags = trusted.withColumn("trusted", lit(True))
    counts = (
        doc_signals.join(trusted_flags, "doc_id", "left")
        .groupBy("levels")
        .agg(count("trusted").alias("positive"), count("*").alias("unlabelled"))
        .toArrow()
    )
    levels = (
        counts["levels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNAL_BIN_EDGES))
    )
    order = np.lexsort(levels.T)
    positive, unlabelled = (
        counts[name].to_numpy()[order] for name in ("positive", "unlabelled")
    )
    # Use one indicator per bin edge, so an unseen bin scores like the bin below it.
    indicators = [
        level[:, None] > np.arange(len(edges))
        for level, edges in zip(levels[order].T, SIGNAL_BIN_EDGES.values())
    ]
    features = np.hstack([np.ones((len(levels), 1), np.float32), *indicators])
    prior, weights = 0.5, np.zeros(features.shape[1])
    if positive.any():
        prior = estimate_prior(features, positive, unlabelled)
        weights = minimise_risk(features, positive, unlabelled, prior)
    edge_weights = np.split(
        weights[1:], np.cumsum([len(edges) for edges in SIGNAL_BIN_EDGES.values()])[:-1]
    )
    bin_weights = tuple(
        (0.0, *np.cumsum(increments).tolist()) for increments in edge_weights
    )
    return QualityModel(fluency, prior, float(weights[0]), bin_weights)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Keep rows scoring at least `min_score`, with all columns. Null text is treated as empty."""
    return docs.where(model.score(column_named(text_column)) >= min_score)


def estimate_prior(
    features: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the positive class prior from the positive and unlabelled counts per feature row.

    In a region containing only positives, the fraction of the corpus equals the prior times the
    fraction of trusted documents. That region is approximated by the top scores of a trusted-versus-
    corpus classifier, down to the cutoff whose ratio has the lowest upper confidence bound.
    """
    p = positive / positive.sum()
    u = unlabelled / unlabelled.sum()
    weights = _run_adam(features, positive.sum(), lambda z: (p + u) * sigmoid(z) - p)
    ranking = np.argsort(-(features @ weights), kind="stable")
    p_above = np.cumsum(p[ranking]).clip(1e-12)
    u_above = np.cumsum(u[ranking])
    confidence_term = np.log(4 / (1 - _PRIOR_CONFIDENCE)) / 2
    margin = np.sqrt(confidence_term / positive.sum()) + np.sqrt(
        confidence_term / unlabelled.sum()
    )
    cutoff = np.argmin((u_above + margin) / p_above)
    return float(min(1.0, u_above[cutoff] / p_above[cutoff]))


def minimise_risk(
    features: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss."""
    positive_mass = prior * positive / positive.sum()
    negative_mass = unlabelled / unlabelled.sum() - positive_mass

    def compute_loss_gradient(logits: np.ndarray) -> np.ndarray:
        negative_class_gradient = negative_mass * sigmoid(logits)
        if negative_mass @ np.logaddexp(0, logits) < 0:
            return -negative_class_gradient
        return negative_class_gradient - positive_mass * sigmoid(-logits)

    return _run_adam(features, positive.sum(), compute_loss_gradient)


def _run_adam(
    features: np.ndarray,
    n_trusted: int,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fit weights using Adam with a linearly decaying learning rate.

    `gradient_fn` returns the gradient of the loss with respect to each row's logit.
    """
    weights, first_moment, second_moment = np.zeros((3, features.shape[1]), np.float32)
    ridge = np.r_[0, np.ones(len(weights) - 1)] * _RIDGE_DOCUMENTS / n_trusted
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _TRAINING_STEPS):
        gradient = (
            gradient_fn(features @ weights).astype(np.float32) @ features
            + ridge * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
    return weights
