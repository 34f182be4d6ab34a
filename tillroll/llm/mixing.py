"""Sample a corpus to match target token shares along multiple dimensions.

Reweighting by source alone skews the language distribution, and vice versa. Iterative proportional
fitting (raking) rescales per-cell token totals one dimension at a time until all marginals match.
A cell's sampling probability is its fitted token count divided by its available token count.

Spark aggregates token counts per cell, and raking runs only on those totals: in memory if there
are at most MAX_CELLS cells, otherwise on a DataFrame. Both paths produce the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.functions.columns import column_named
from tillroll.llm.raking import TOLERANCE, ArrayCells, TableCells, fit_rates
from tillroll.llm.spreading import with_group_aggregates
from tillroll.sources.workspace import materialize

logger = logging.getLogger(__name__)

MAX_CELLS = 2_000_000

# Broadcast threshold for the rates table, and the estimated per-cell overhead excluding values.
_BROADCAST_BYTES = 50 << 20
_CELL_BYTES = 200


@dataclass(frozen=True)
class TemperedTarget:
    """Temperature sampling: target shares proportional to corpus shares raised to `exponent`.

    An exponent of 1 preserves the distribution and 0 makes it uniform. Every distinct value,
    including null, gets its own share regardless of cardinality. A value with too few tokens for
    its share is fully sampled, and the shortfall is redistributed proportionally among the rest.
    """

    exponent: float


@dataclass(frozen=True)
class Marginal:
    """A dimension and its target distribution: a `TemperedTarget` or a weight per value.

    The None key sets the combined weight of null and unlisted values, which defaults to zero.
    Values with no tokens cannot meet their target, so the remaining weights are renormalized.
    """

    value: Column
    target: TemperedTarget | Mapping[str | None, float]


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling `rates` per `cell`. `error` is the maximum deviation from a target share."""

    cell: Column
    rates: DataFrame
    expected_tokens: float
    error: float

    def draw(self, docs: DataFrame, key: Column, seed: int = 0) -> DataFrame:
        """Add or replace the `probability` and `selected` columns.

        Selection hashes `key`, so it is deterministic across retries, and equal or null keys get
        the same random value. Cells not seen during fitting have probability 0.
        """
        joined_df, probability = self._with_probability(docs)
        other_columns = docs.drop("probability", "selected").columns
        return joined_df.select(
            *map(column_named, other_columns),
            probability.alias("probability"),
            (_hash_to_uniform(key, seed) < probability).alias("selected"),
        )

    def sample(self, docs: DataFrame, key: Column, seed: int = 0) -> DataFrame:
        """Return the rows that `draw` selects, with their columns unchanged."""
        joined_df, probability = self._with_probability(docs)
        return joined_df.where(_hash_to_uniform(key, seed) < probability).select(
            docs["*"]
        )

    def _with_probability(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        join_key, rate_column = (f"{name}_{uuid4().hex}" for name in ("cell", "rate"))
        joined_df = docs.withColumn(join_key, self.cell).join(
            self.rates.toDF(join_key, rate_column), join_key, "left"
        )
        return joined_df, coalesce(rate_column, lit(0.0))


def fit_mixture(
    docs: DataFrame, tokens: Column, marginals: Sequence[Marginal], token_share: float
) -> Mixture:
    """Fit probabilities that sample `token_share` of all tokens and match every marginal.

    Sampling is without replacement. If every target is a `TemperedTarget`, the token budget is
    always met. Explicit weights are hard constraints: if there are too few tokens, the sample
    shrinks to the largest size that meets the targets and a warning is logged. Conflicting targets
    are approximated by raking, also with a warning. Null or negative `tokens` are treated as zero,
    duplicate rows are counted separately, and a corpus with no tokens yields an empty sample.
    """
    cell = array(*map(_marginal_value, marginals))
    totals_df = materialize(
        docs.select(cell, greatest(tokens.cast("long"), lit(0)))
        .toDF("cell", "tokens")
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("id", monotonically_increasing_id())
    )
    cell_bytes = _CELL_BYTES + 2 * octet_length(array_join("cell", ""))
    n_cells, n_bytes, n_tokens = totals_df.agg(
        count("*"), F.sum(cell_bytes), F.sum("tokens")
    ).first()
    budget = float(min(token_share, 1) * (n_tokens or 0))
    if budget <= 0:
        return Mixture(cell, totals_df.select("cell", lit(0.0)).limit(0), 0.0, 0.0)

    may_shrink = not all(
        isinstance(marginal.target, TemperedTarget) for marginal in marginals
    )
    cells_df = totals_df
    for dim, marginal in enumerate(marginals):
        cells_df = _with_target_share(cells_df, dim, marginal, budget)
    table_cells = TableCells(cells_df.drop("cell"), range(len(marginals)))
    if n_cells <= MAX_CELLS:
        ids, array_cells = _collect_cells(table_cells)
        fitted = fit_rates(array_cells, budget, may_shrink)
        rates_by_id_df = docs.sparkSession.createDataFrame(
            pa.table({"id": ids, "rate": fitted.rates})
        )
    else:
        fitted = fit_rates(table_cells, budget, may_shrink)
        rates_by_id_df = fitted.rows.select("id", fitted.rates.alias("rate"))
    rates_df = materialize(totals_df.join(rates_by_id_df, "id").select("cell", "rate"))

    expected_tokens = fitted.drawn()
    max_error, total_error = fitted.misses(max(expected_tokens, 1e-300))
    if total_error > 100 * TOLERANCE:
        logger.warning(
            "the targets contradict each other; a share is missed by %.2g", max_error
        )
    if expected_tokens < (1 - 100 * TOLERANCE) * budget:
        logger.warning(
            "the targets allow only %.0f of the %.0f tokens asked for",
            expected_tokens,
            budget,
        )
    return Mixture(
        cell,
        broadcast(rates_df) if n_bytes <= _BROADCAST_BYTES else rates_df,
        expected_tokens,
        max_error,
    )


def calibrate_sampling_rates(
    available_tokens: np.ndarray,
    group_indices: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    budget: float,
) -> np.ndarray:
    """Return per-cell rates for the largest sample within `budget` that meets the target shares."""
    return fit_rates(ArrayCells(available_tokens, group_indices, targets), budget).rates


def _marginal_value(marginal: Marginal) -> Column:
    """Return the dimension value as a string, or null if explicit weights do not list it."""
    value = marginal.value.cast("string")
    if isinstance(marginal.target, TemperedTarget):
        return value
    listed_values = lit([name for name in marginal.target if name is not None]).cast(
        "array<string>"
    )
    return get(array_intersect(array(value), listed_values), 0)


def _with_target_share(
    cells_df: DataFrame, dim: int, marginal: Marginal, budget: float
) -> DataFrame:
    """Add the target share and group ID (minimum cell ID) for each cell's value in `dim`."""
    group_column = f"place{dim}"
    size_column = f"size{dim}"
    # Wrap the value in an array to make the key null-safe.
    keyed_df = cells_df.withColumn("value", F.slice("cell", dim + 1, 1))
    aggregations = {group_column: (F.min, "id"), size_column: (F.sum, "tokens")}
    cells_df = materialize(
        with_group_aggregates(keyed_df, "value", "id", **aggregations).drop("value")
    )
    weight = _target_weight(marginal, col("cell")[dim], col(size_column))
    values_df = cells_df.where(col("id") == col(group_column))
    if isinstance(marginal.target, TemperedTarget):
        share = _capped_share(values_df, weight, most=col(size_column) / budget)
    else:
        share = weight / (values_df.agg(F.sum(weight)).first()[0] or 1)
    return cells_df.withColumn(f"target{dim}", share)


def _capped_share(values_df: DataFrame, weight: Column, most: Column) -> Column:
    """Return shares that sum to 1, capped at `most` and otherwise proportional to `weight`."""
    scale = 0.0
    while True:
        is_capped = most <= scale * weight
        capped_total, uncapped_weight = values_df.agg(
            F.sum(when(is_capped, most).otherwise(0.0)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (1 - capped_total) / uncapped_weight if uncapped_weight else scale
        if next_scale <= scale * (1 + 1e-12):
            return least(most, scale * weight)
        scale = next_scale


def _target_weight(marginal: Marginal, value: Column, n_tokens: Column) -> Column:
    """Return the unnormalized target weight of a dimension value with `n_tokens` tokens."""
    target = marginal.target
    if isinstance(target, TemperedTarget):
        weight = n_tokens**target.exponent
    else:
        explicit_weights = {
            name: float(target[name]) for name in target if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(explicit_weights)).cast("array<string>"),
            lit(list(explicit_weights.values())).cast("array<double>"),
        )
        weight = coalesce(
            try_element_at(weight_map, value), lit(float(target.get(None, 0)))
        )
    return when(n_tokens > 0, weight).otherwise(0.0)


def _collect_cells(table_cells: TableCells) -> tuple[np.ndarray, ArrayCells]:
    """Collect cells to the driver and return their IDs and data, both sorted by ID."""
    columns = [
        f"{name}{dim}" for dim in table_cells.dimensions for name in ("place", "target")
    ]
    rows = table_cells.rows.select("id", "tokens", *columns).toArrow().sort_by("id")
    group_indices, targets = [], []
    for dim in table_cells.dimensions:
        _, first_indices, inverse = np.unique(
            rows[f"place{dim}"], return_index=True, return_inverse=True
        )
        group_indices.append(inverse)
        targets.append(rows[f"target{dim}"].to_numpy()[first_indices])
    return rows["id"].to_numpy(), ArrayCells(
        rows["tokens"].to_numpy(), group_indices, targets
    )


def _hash_to_uniform(key: Column, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit("mixture"), lit(seed), key), 11) / 2**53
