"""Range partitioning helpers that compute boundaries from the ID column alone.

Spark's built-in range partitioning samples entire rows, so it computes them twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, get, lit, percentile_approx, when


def range_boundaries(df: DataFrame, column: str, n_ranges: int) -> list[int]:
    """Return sorted, distinct upper bounds for all but the last of about `n_ranges` equal ranges."""
    if n_ranges < 2:
        return []
    quantiles = expr(
        f"array({', '.join(f'{n / n_ranges}D' for n in range(1, n_ranges))})"
    )
    (boundaries,) = df.agg(percentile_approx(column, quantiles, 10 * n_ranges)).first()
    return sorted(set(boundaries or []))


def id_array(ids: Sequence[int]) -> Column:
    """Return the IDs as a single array literal."""
    return expr(f"array({', '.join(f'{value:d}L' for value in ids)})").cast(
        "array<bigint>"
    )


def range_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the boundaries below a value using binary search."""

    def advance_index(index: Column, step: Column) -> Column:
        is_above = get(id_array(boundaries), index + step - 1) < value
        return when(is_above, index + step).otherwise(index)

    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(steps, lit(0), advance_index)
