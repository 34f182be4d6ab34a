"""Print completion probabilities, modelling the status history as a Markov chain."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tillroll.functions.money import null_to_zero
from tillroll.operators.history import log_entries, timelines
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.shop import Shop, Source
from tillroll.sources.workspace import materialize

_CONVERGENCE_TOLERANCE = 1e-13


def print_completion_odds(
    spark: SparkSession,
    source: Source,
    settings: Settings = DETERMINISTIC_SETTINGS,
    direct_solve_moves: int = 2000,
) -> DataFrame:
    """Estimate the probability of eventually reaching the printed status from each status.

    Transitions are weighted by distinct order count, so an order that repeats one counts once.
    A shop typically has few statuses, so up to `direct_solve_moves` distinct transitions are solved
    as one linear system. Larger chains are iterated in Spark until the probabilities converge.
    """
    history = Shop.open(spark, source).history
    weights = materialize(_transition_counts(history))
    outgoing_weights = weights.groupBy("status").agg(
        F.sum("weight").alias("weight_out")
    )
    transitions = (
        weights.join(outgoing_weights, "status")
        .where(col("target").isNotNull() & (col("status") != settings.printed_status))
        .select("status", "target", (col("weight") / col("weight_out")).alias("share"))
    )
    transition_rows = transitions.take(direct_solve_moves + 1)
    if len(transition_rows) <= direct_solve_moves:
        probabilities = _solve_probabilities(
            spark, transition_rows, settings.printed_status
        )
    else:
        probabilities = _iterate_probabilities(
            materialize(transitions), settings.printed_status
        )
    order_count = count_distinct("orders_id").alias("n_orders")
    status_counts = log_entries(history).groupBy("status").agg(order_count)
    return status_counts.join(probabilities, "status", "left").select(
        col("status").alias("orders_status"),
        "n_orders",
        null_to_zero("chance").alias("print_chance"),
    )


def _transition_counts(history: DataFrame) -> DataFrame:
    """Count distinct orders per `status` to `target` transition; `target` is null where a log ends."""
    return (
        timelines(history)
        .with_next("target", col("status"))
        .where(~col("target").eqNullSafe(col("status")))
        .summarize(["status", "target"], lit(1).alias("weight"))
        .groupBy("status", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _solve_probabilities(
    spark: SparkSession, transitions: Sequence[Row], absorbing_status: int
) -> DataFrame:
    """Solve p = P @ p for the absorption probabilities, where P is the transition matrix.

    Every order's log is finite, so the system is never singular.
    """
    statuses = sorted(
        {
            absorbing_status,
            *(row.status for row in transitions),
            *(row.target for row in transitions),
        }
    )
    status_index = {status: i for i, status in enumerate(statuses)}
    coefficients = np.eye(len(statuses))
    for row in transitions:
        coefficients[status_index[row.status], status_index[row.target]] -= row.share
    probabilities = np.linalg.solve(
        coefficients, np.equal(statuses, absorbing_status).astype(float)
    ).clip(0, 1)
    return _probability_table(spark, statuses, probabilities)


def _iterate_probabilities(transitions: DataFrame, absorbing_status: int) -> DataFrame:
    """Compute the absorption probabilities by fixed-point iteration until convergence."""
    absorbing_df = _probability_table(
        transitions.sparkSession, [absorbing_status], [1.0]
    )
    probabilities = absorbing_df
    total = 1.0
    delta = 1.0
    while delta > _CONVERGENCE_TOLERANCE * total:
        probabilities = materialize(
            transitions.join(
                probabilities.withColumnRenamed("status", "target"), "target"
            )
            .groupBy("status")
            .agg(F.sum(col("share") * col("chance")).alias("chance"))
            .unionByName(absorbing_df)
        )
        delta = probabilities.agg(F.sum("chance")).first()[0] - total
        total += delta
    return probabilities


def _probability_table(
    spark: SparkSession, statuses: Sequence[int], probabilities: Sequence
) -> DataFrame:
    columns = {"status": pa.array(statuses, pa.int32()), "chance": probabilities}
    return spark.createDataFrame(pa.table(columns))
