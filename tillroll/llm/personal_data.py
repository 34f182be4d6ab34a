"""Finding and redacting personal data by weak supervision.

Patterns propose candidate spans. Regex, gazetteer and context labelers vote on each; expectation-
maximisation estimates from their agreement how reliable each is for each kind; and a classifier
trained on the resulting soft labels makes the decision.

Texts only ever meet built-in functions, in their own row, so nothing is shuffled but the counts
of distinct feature vectors. There are at most 3 ** len(LABELERS) * 2 ** len(TRAITS) per kind.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    flatten,
    inline,
    lit,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tillroll.functions.columns import column_named
from tillroll.functions.text import null_to_empty
from tillroll.llm import label_model
from tillroll.llm.labelers import (
    ENTITY_TYPES,
    LABELERS,
    SPAN_FEATURES,
    EntityType,
    extract_span_features,
)
from tillroll.llm.logistic import logit
from tillroll.llm.spans import sort_spans, find_matches, replace_spans

_RULE_BASED_TYPES = [kind.name for kind in ENTITY_TYPES if kind.certain]


@dataclass(frozen=True)
class SpanClassifier:
    """For one kind: its labelers' reliabilities, and the weights of its votes and traits."""

    reliabilities: Mapping[str, float]
    bias: float
    weights: tuple[float, ...]

    def accepts(self, features: Column) -> Column:
        """Whether a span with these votes and traits is more likely personal data than not."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(self.bias), lambda a, b: a + b) > 0


def fit_span_classifiers(
    docs: DataFrame, text_column: str = "text"
) -> dict[str, SpanClassifier]:
    """Learn a classifier per kind from the candidates of all whole texts.

    Null texts have none and repeated rows count each time. A kind without candidates, as in an
    empty table, takes all its labelers to be equally reliable.
    """

    def described(kind: EntityType, found: Column) -> Column:
        return transform(
            found,
            lambda match: struct(
                lit(kind.name).alias("kind"), _match_features(kind, match)
            ),
        )

    candidates = _map_pii_kinds(column_named(text_column), described)
    tally = (
        docs.select(inline(candidates)).groupBy("kind", "features").count().collect()
    )
    return {
        kind.name: _fit_span_classifier(
            sorted(row[1:] for row in tally if row.kind == kind.name)
        )
        for kind in ENTITY_TYPES
    }


def find_personal_data_spans(
    text: Column, classifiers: Mapping[str, SpanClassifier]
) -> Column:
    """The `kind`, `start` and `end` of all personal data in a whole text, in text order.

    Every well-formed span of a certain kind is there, even if it overlaps another. The spans that
    the classifiers add are left out where they lie within another. A null text has none.
    """

    def accepted(kind: EntityType, found: Column) -> Column:
        def is_personal(match: Column) -> Column:
            if kind.certain:
                return kind.well_formed(match["value"])
            return classifiers[kind.name].accepts(_match_features(kind, match))

        def span(match: Column) -> Column:
            start = match["start"].alias("start")
            end = match["end"].alias("end")
            return struct(lit(kind.name).alias("kind"), start, end)

        return transform(F.filter(found, is_personal), span)

    def stays(placed: Column) -> Column:
        return placed["span"]["kind"].isin(_RULE_BASED_TYPES) | (
            placed["span"]["end"] > placed["reach"]
        )

    return F.filter(sort_spans(_map_pii_kinds(text, accepted)), stays)["span"]


def redact(
    docs: DataFrame,
    classifiers: Mapping[str, SpanClassifier],
    text_column: str = "text",
) -> DataFrame:
    """Replace all personal data by tags such as <EMAIL>.

    Every row and every other column stays, and a text without any, or null, is unchanged.
    """
    text = column_named(text_column)

    def tag(span: Column) -> Column:
        return concat(lit("<"), upper(span["kind"]), lit(">"))

    return docs.withColumn(
        text_column,
        replace_spans(text, find_personal_data_spans(text, classifiers), tag),
    )


def _map_pii_kinds(text: Column, use: Callable[[EntityType, Column], Column]) -> Column:
    """What `use` makes of each kind's matches, as one array. Each precondition is tested once."""
    text = null_to_empty(text)

    def joined(arrays: list[Column]) -> Column:
        return flatten(array_compact(array(*arrays)))

    def if_text_has(needs: str) -> Column:
        found = [
            use(kind, find_matches(text, kind.pattern))
            for kind in ENTITY_TYPES
            if kind.needs == needs
        ]
        return when(text.rlike(needs), joined(found))

    return joined(
        [
            if_text_has(needs)
            for needs in dict.fromkeys(kind.needs for kind in ENTITY_TYPES)
        ]
    )


def _match_features(kind: EntityType, match: Column) -> Column:
    return array(*kind.votes(match), *extract_span_features(match)).alias("features")


def _fit_span_classifier(tally: list[tuple[list[int], int]]) -> SpanClassifier:
    features = np.array([row for row, _ in tally], float).reshape(
        -1, len(LABELERS) + len(SPAN_FEATURES)
    )
    counts = np.array([count for _, count in tally], float)
    votes = features[:, : len(LABELERS)]
    reliabilities = label_model.estimate_reliabilities(votes, counts)
    as_voted = logit(np.r_[label_model.PRIOR, reliabilities])
    bias, *weights = label_model.fit_soft_labels(
        np.c_[np.ones(len(features)), features],
        label_model.compute_posteriors(votes, reliabilities),
        counts,
        start=np.r_[as_voted, np.zeros(len(SPAN_FEATURES))],
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())), bias, tuple(weights)
    )
