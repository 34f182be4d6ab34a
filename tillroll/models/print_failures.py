"""Predict which orders will fail to print."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, exp, lit, octet_length, struct

from tillroll.functions.money import null_to_zero
from tillroll.functions.tax_ids import (
    clean_tax_id,
    printed_tax_id,
    tax_id_validation_error,
)
from tillroll.functions.text import null_to_empty
from tillroll.functions.times import timestamp_literal
from tillroll.operators.pricing import price_orders, printer_checks
from tillroll.operators.results import ARRIVAL_KEY, is_terminal, is_error
from tillroll.operators.totals import discount_rows
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import materialize

_LONG_RECEIPT_LINES = (8, 16, 32)
_RIDGE_PENALTY = 0.01


def print_failure_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    score_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Predict the `risk` that the first print fails, for orders purchased at or after `score_from`.

    A logistic regression is trained on earlier orders only. `failed` is the actual outcome, where
    known, so the output also serves as a held-out test set.
    """
    shop = Shop.open(spark, source)
    features_df = risk_features(shop, settings)
    feature_columns = features_df.drop("orders_id", "date_purchased").columns
    orders = materialize(
        features_df.join(first_outcomes(shop.results), "orders_id", "left")
    )
    is_before_cutoff = col("date_purchased") < timestamp_literal(score_from)
    risk = fit_risk(
        orders.where(is_before_cutoff & col("failed").isNotNull()), feature_columns
    )
    return orders.where(~is_before_cutoff).select(
        "orders_id", "failed", risk.alias("risk")
    )


def first_outcomes(results: DataFrame) -> DataFrame:
    """Return whether each order's first completed print attempt `failed`."""
    first_attempt = F.min(
        struct(*ARRIVAL_KEY, is_error().eqNullSafe(True).alias("failed"))
    )
    return (
        results.where(is_terminal())
        .groupBy("orders_id")
        .agg(first_attempt["failed"].alias("failed"))
    )


def risk_features(shop: Shop, settings: Settings) -> DataFrame:
    """Build one binary feature per potential failure cause, all known before the order is sent."""
    rate = col("products_tax")
    quantity = col("products_quantity")
    name = null_to_empty("products_name")
    line_conditions = {
        "fractional_rate": rate != rate.cast("int"),
        "fractional_quantity": quantity != quantity.cast("long"),
        "no_quantity": null_to_zero(quantity) <= 0,
        "no_amount": null_to_zero("final_price") <= 0,
        "no_name": name == "",
        "cut_name": octet_length(name) > settings.name_bytes,
    }
    line_flags = shop.products.groupBy("orders_id").agg(
        *(
            bool_or(condition).alias(feature)
            for feature, condition in line_conditions.items()
        )
    )
    discount_counts = discount_rows(shop.totals, settings).groupBy("orders_id").count()
    tax_id = clean_tax_id(printed_tax_id(col("customers_nip")))
    orders = shop.orders.select("orders_id", "date_purchased", tax_id.alias("tax_id"))
    conditions = {
        **{feature: col(feature) for feature in line_conditions},
        **{
            f"fails_{check}": left != right
            for check, (left, right) in printer_checks().items()
        },
        **{f"over_{n}_lines": col("n_lines") > n for n in _LONG_RECEIPT_LINES},
        "no_lines": col("n_lines") == 0,
        "no_total": col("order_total") == 0,
        "negative_shipping": col("shipping_total") < 0,
        "several_discounts": col("count") > 1,
        "invalid_tax_id": tax_id_validation_error(col("tax_id")).isNotNull(),
    }
    flags = [
        null_to_zero(condition.cast("int")).alias(feature)
        for feature, condition in conditions.items()
    ]
    return (
        price_orders(orders, shop, settings)
        .join(line_flags, "orders_id", "left")
        .join(discount_counts, "orders_id", "left")
        .select("orders_id", "date_purchased", *flags)
    )


def fit_risk(train_df: DataFrame, feature_columns: list[str]) -> Column:
    """Fit a logistic regression on binary features and return P(`failed`) as a column expression.

    Orders with identical features and label are first aggregated into one weighted row, so the cost
    of an optimizer iteration doesn't grow with the order count. Falls back to the smoothed base
    rate unless the training data contains both classes.
    """
    weighted_df = materialize(train_df.groupBy(*feature_columns, "failed").count())
    class_counts = dict(weighted_df.groupBy("failed").sum("count").collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))
    assembled_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(weighted_df.withColumn("label", col("failed").cast("double")))
    model = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(assembled_df)
    feature_weights = zip(
        feature_columns, model.coefficients.toArray().tolist(), strict=True
    )
    log_odds = sum(
        (col(name) * weight for name, weight in feature_weights), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
