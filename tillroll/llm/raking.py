"""Iterative proportional fitting (raking) of sampling rates over a table of cells.

A cell is one combination of dimension values with its token count. The algorithm runs on either
`ArrayCells` (in memory) or `TableCells` (Spark), which implement the same interface.

Targets often conflict, for example when every source has a single language. The sweeps then
oscillate, so raking stops early once the remaining sweeps would not reallocate any tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from tillroll.llm.spreading import with_group_aggregates
from tillroll.llm.tables import materialize_step
from tillroll.sources.workspace import materialize

TOLERANCE = 1e-6

_MAX_SWEEPS = 500
_SWEEP_HISTORY_SIZE = 10
_BISECTIONS = 12
_MAX_WEIGHT = 1e100
# Raking has stalled if the remaining sweeps would reallocate less than this share of the budget.
_STALLED = TOLERANCE / 100
# A value is fully sampled if its target reaches this share of its tokens (allows for rounding).
_SATURATION_THRESHOLD = 1 - 1e-9


@dataclass(frozen=True)
class ArrayCells:
    """In-memory cells. Per dimension, `places` holds each cell's index into the target shares."""

    available: np.ndarray
    places: Sequence[np.ndarray]
    targets: Sequence[np.ndarray]
    weights: np.ndarray | None = None
    ceiling: float = math.inf
    earlier: np.ndarray | None = None

    @property
    def rates(self) -> np.ndarray:
        return self.weights.clip(max=self.ceiling)

    def started(self, budget: float, ceiling: float) -> ArrayCells:
        """Initialize equal weights, capping rates at `ceiling`. Saturated values stay at the cap."""
        weights = np.ones(len(self.available))
        if ceiling < math.inf:
            for indices, target in zip(self.places, self.targets):
                sizes = np.bincount(indices, self.available, len(target))
                weights[(budget * target >= _SATURATION_THRESHOLD * sizes)[indices]] = (
                    _MAX_WEIGHT
                )
        return replace(self, weights=weights, ceiling=ceiling)

    def swept(self, budget: float) -> ArrayCells:
        """Run one sweep, scaling the weights to each dimension's targets in turn."""
        cells = self
        for indices, target in zip(self.places, self.targets):
            sampled = np.bincount(indices, self.available * cells.rates, len(target))
            factors = np.divide(
                budget * target, sampled, out=np.zeros(len(target)), where=sampled > 0
            )
            cells = replace(
                self, weights=(cells.weights * factors[indices]).clip(max=_MAX_WEIGHT)
            )
        return cells

    def after(self, run_sweeps: Callable[[ArrayCells], ArrayCells]) -> ArrayCells:
        """Apply `run_sweeps`, keeping the starting weights but no intermediate results."""
        return run_sweeps(replace(self, earlier=self.weights))

    def drift(self, repeats: int) -> float:
        """Estimate the tokens reallocated if each weight's last change recurred `repeats` times.

        Extrapolating weights rather than rates accounts for cells that are still above the ceiling
        but decreasing, and for cells that are still negligible but growing.
        """
        ones = np.ones(len(self.weights))
        with np.errstate(over="ignore"):
            change = np.divide(
                self.weights, self.earlier, out=ones, where=self.earlier > 0
            )
            projected = (self.weights * change**repeats).clip(
                max=min(self.ceiling, _MAX_WEIGHT)
            )
        return float((self.available * abs(projected - self.rates)).sum())

    def scaled(self, factor: float) -> ArrayCells:
        """Multiply all rates by `factor`, capping them at 1."""
        return replace(self, weights=self.rates * factor, ceiling=1.0)

    def retargeted(self) -> ArrayCells:
        """Replace the targets with the currently sampled shares."""
        return replace(self, targets=self._shares(self.drawn()))

    def drawn(self) -> float:
        return float((self.available * self.rates).sum())

    def highest(self) -> float:
        return float(self.rates[self.available > 0].max())

    def misses(self, total: float) -> tuple[float, float]:
        """Return the max absolute error in shares of `total`, and the max per-dimension sum."""
        errors = [
            abs(share - target)
            for share, target in zip(self._shares(total), self.targets)
        ]
        return float(max(map(np.max, errors))), float(max(map(np.sum, errors)))

    def _shares(self, total: float) -> list[np.ndarray]:
        sampled = self.available * self.rates
        return [
            np.bincount(p, sampled, len(t)) / total
            for p, t in zip(self.places, self.targets)
        ]


@dataclass(frozen=True)
class TableCells:
    """Spark-backed cells: `id`, `tokens` and, per dimension, `place<n>`, `size<n>`, `target<n>`."""

    rows: DataFrame
    dimensions: range
    ceiling: float = math.inf

    @property
    def rates(self) -> Column:
        return least("weight", lit(self.ceiling))

    def started(self, budget: float, ceiling: float) -> TableCells:
        weight = lit(1.0)
        if ceiling < math.inf:
            for dim in self.dimensions:
                is_saturated = budget * col(
                    f"target{dim}"
                ) >= _SATURATION_THRESHOLD * col(f"size{dim}")
                weight = when(is_saturated, _MAX_WEIGHT).otherwise(weight)
        return TableCells(
            self.rows.withColumn("weight", weight), self.dimensions, ceiling
        )

    def swept(self, budget: float) -> TableCells:
        cells = self
        for dim in self.dimensions:
            factor = coalesce(
                try_divide(budget * col(f"target{dim}"), "drawn"), lit(0.0)
            )
            weight = least(col("weight") * factor, lit(_MAX_WEIGHT))
            df = cells._with_drawn(dim).withColumn("weight", weight)
            cells = replace(self, rows=materialize(df.drop("drawn")))
        return cells

    def after(self, run_sweeps: Callable[[TableCells], TableCells]) -> TableCells:
        initial = replace(self, rows=self.rows.withColumn("earlier", col("weight")))
        return replace(
            self,
            rows=materialize_step(
                self.rows.sparkSession, lambda: run_sweeps(initial).rows
            ),
        )

    def drift(self, repeats: int) -> float:
        change = coalesce(try_divide("weight", "earlier"), lit(1.0))
        projected = least(
            col("weight") * change**repeats, lit(min(self.ceiling, _MAX_WEIGHT))
        )
        return self.rows.agg(
            F.sum(col("tokens") * F.abs(projected - self.rates))
        ).first()[0]

    def scaled(self, factor: float) -> TableCells:
        return TableCells(
            self.rows.withColumn("weight", self.rates * factor), self.dimensions, 1.0
        )

    def retargeted(self) -> TableCells:
        total, cells = self.drawn(), self
        for dim in self.dimensions:
            df = cells._with_drawn(dim).withColumn(f"target{dim}", col("drawn") / total)
            cells = replace(self, rows=materialize(df.drop("drawn")))
        return cells

    def drawn(self) -> float:
        return self.rows.agg(F.sum(col("tokens") * self.rates)).first()[0]

    def highest(self) -> float:
        return self.rows.where("tokens > 0").agg(F.max(self.rates)).first()[0]

    def misses(self, total: float) -> tuple[float, float]:
        struct_exprs = (
            f"struct(place{dim} AS place, target{dim} AS target)"
            for dim in self.dimensions
        )
        return tuple(
            self.rows.select(
                "*", posexplode(array(*map(expr, struct_exprs))).alias("n", "value")
            )
            .groupBy("n", "value.place")
            .agg(
                F.abs(F.sum(col("tokens") * self.rates) / total - F.max("value.target"))
            )
            .toDF("n", "place", "miss")
            .groupBy("n")
            .agg(F.max("miss").alias("largest"), F.sum("miss").alias("summed"))
            .agg(F.max("largest"), F.max("summed"))
            .first()
        )

    def _with_drawn(self, dim: int) -> DataFrame:
        """Add `drawn`, the total tokens sampled for each row's value in dimension `dim`."""
        df = self.rows.withColumn("own", col("tokens") * self.rates)
        return with_group_aggregates(
            df, f"place{dim}", "id", drawn=(F.sum, "own")
        ).drop("own")


Cells = TypeVar("Cells", ArrayCells, TableCells)


def fit_rates(cells: Cells, budget: float, allow_shrink: bool = True) -> Cells:
    """Fit rates of at most 1 that meet the target shares with the most tokens, up to `budget`.

    If `allow_shrink` is false, use the full budget even if the shares deviate from the targets.
    """
    uncapped, converged = _rake(cells, budget, ceiling=math.inf)
    max_rate = uncapped.highest()
    if max_rate <= 1:
        return uncapped
    # Scaling all cells down always works, but redistributing from saturated cells keeps more tokens.
    feasible = cells if converged else uncapped.retargeted()
    best = uncapped.scaled(1 / max_rate)
    low = budget / max_rate
    high = budget
    trial_budget = budget
    for _ in range(_BISECTIONS):
        fitted, converged = _rake(feasible, trial_budget, ceiling=1.0)
        if not allow_shrink:
            return _scale_to_budget(fitted, budget)
        if not converged:
            high = trial_budget
        elif trial_budget == budget:
            return fitted
        else:
            best, low = fitted, trial_budget
        trial_budget = math.sqrt(low * high)
    return best


def _scale_to_budget(cells: Cells, budget: float) -> Cells:
    """Scale all rates uniformly, capping each at 1, until the sampled tokens match the budget."""
    factor = 1.0
    for _ in range(_MAX_SWEEPS):
        sampled = cells.scaled(factor).drawn()
        if abs(sampled - budget) <= TOLERANCE * budget:
            break
        factor = min(factor * budget / sampled, _MAX_WEIGHT)
    return cells.scaled(factor)


def _rake(cells: Cells, budget: float, ceiling: float) -> tuple[Cells, bool]:
    """Fit rates capped at `ceiling`. Return the cells and whether they converged to the targets."""
    converged = False

    def run_sweeps(cells: Cells) -> Cells:
        nonlocal converged
        for _ in range(_SWEEP_HISTORY_SIZE):
            cells = cells.swept(budget)
            # Sum the errors: with millions of values, each one alone is below the tolerance.
            if converged := cells.misses(budget)[1] <= TOLERANCE:
                break
        return cells

    cells = cells.started(budget, ceiling)
    for remaining_rounds in reversed(range(_MAX_SWEEPS // _SWEEP_HISTORY_SIZE)):
        cells = cells.after(run_sweeps)
        if converged or cells.drift(remaining_rounds) < _STALLED * budget:
            break
    return cells, converged
