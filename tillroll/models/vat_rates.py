"""Predict a product's VAT rate from its name.

The model is a decision list (Yarowsky, 1994): each word predicts the most frequent rate among the
products whose names contain it, and a name takes the prediction of its highest-confidence word.
The model consists of counts, so exact leave-one-out predictions are computed by subtraction, with
no cross-validation folds to train.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    lit,
    lower,
    regexp_replace,
    row_number,
    split,
    struct,
    translate,
)

from tillroll.operators.groups import lookup
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import materialize

# Smoothing pseudocount added to each word's total, so that rare words don't get high confidence.
_DOUBT = 2


def vat_rate_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's most frequent and predicted rates, marked `suspect` if they differ."""
    products = materialize(
        most_frequent_names_and_rates(Shop.open(spark, source).products)
    )
    is_mismatch = coalesce(col("predicted_rate") != col("usual_rate"), lit(False))
    return products.join(predict_rates(products), "products_id", "left").withColumn(
        "suspect", is_mismatch
    )


def most_frequent_names_and_rates(lines: DataFrame) -> DataFrame:
    """Return the most frequent `name` and VAT rate (`usual_rate`) of each product."""
    line_counts = (
        lines.where(
            "products_id IS NOT NULL AND products_tax IS NOT NULL AND products_name <> ''"
        )
        .groupBy("products_id", "products_name", "products_tax")
        .count()
    )

    def count_values(column: str) -> DataFrame:
        return line_counts.groupBy("products_id", col(column).alias("value")).agg(
            F.sum("count").alias("n")
        )

    lowest_mode = F.min(struct(-col("n"), "value"))["value"]
    highest_mode = F.max(struct("n", "value"))["value"]
    names = (
        count_values("products_name")
        .groupBy("products_id")
        .agg(lowest_mode.alias("name"))
    )
    rates = (
        count_values("products_tax")
        .groupBy("products_id")
        .agg(highest_mode.alias("usual_rate"))
    )
    return names.join(rates, "products_id")


def predict_rates(products: DataFrame) -> DataFrame:
    """Compute each product's `predicted_rate` from its name and the other products' rates."""
    product_words = products.select(
        "products_id", "usual_rate", explode(_tokenize_name(col("name"))).alias("word")
    )
    # Each word has one row per rate here. Excluding one product can only promote the runner-up,
    # so the top two rates are enough.
    word_window = Window.partitionBy("word")
    rank_window = word_window.orderBy(desc("first"))
    word_stats = (
        product_words.groupBy("word", col("usual_rate").alias("rate"))
        .agg(count("*").alias("votes"))
        .withColumn("first", struct("votes", "rate"))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "second": lead("first").over(rank_window),
                "n_others": F.sum("votes").over(word_window) - 1,
            }
        )
        .where(col("place") == 1)
        .select("word", "first", "second", "n_others")
    )

    def exclude_own_vote(candidate: Column) -> Column:
        own_vote = (candidate["rate"] == col("usual_rate")).cast("long")
        return candidate.withField("votes", candidate["votes"] - own_vote)

    best_candidate = greatest(
        exclude_own_vote(col("first")), exclude_own_vote(col("second"))
    )
    confidence = col("best.votes") / (col("n_others") + _DOUBT)
    return (
        lookup(product_words, word_stats, "word")
        .withColumn("best", best_candidate)
        .where(col("best.votes") > 0)
        .groupBy("products_id")
        .agg(F.max(struct(confidence, "best.rate"))["rate"].alias("predicted_rate"))
    )


def _tokenize_name(name: Column) -> Column:
    """Split a name into distinct lowercase, unaccented words, plus '' as a catch-all token."""
    normalized = regexp_replace(
        translate(lower(name), "ąćęłńóśźż", "acelnoszz"), r"\p{M}", ""
    )
    return array_union(split(normalized, r"[^\p{L}]+"), array(lit("")))
