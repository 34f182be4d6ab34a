"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark aggregates the moments of all vectors in two passes. The first approximates the mean. The
second centres on that estimate before multiplying and corrects for the residual, so vectors far
from the origin lose no precision. Only the covariance matrix is collected to the driver. Its
eigenvectors are computed in single precision and refined to double (`eigen.py`).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, forall, size, when

from tillroll.functions.columns import column_named
from tillroll.llm.batches import counts_to_offsets
from tillroll.llm.eigen import EPSILON, compute_refined_eigenpairs
from tillroll.llm.spreading import sum_batch_arrays


@dataclass(frozen=True)
class Moments:
    """The mean (`origin` plus `remainder`) and population covariance of `n` vectors."""

    n: int
    origin: np.ndarray
    remainder: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on `n` vectors.

    `components` holds one unit vector per column, in descending order of `variances`.
    """

    n: int
    origin: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> list[Fraction]:
        """The mean of each dimension, with more than double precision."""
        return [Fraction(a) + Fraction(b) for a, b in zip(self.origin, self.remainder)]

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vector: Column) -> Column:
        """Whiten a vector column, returning null for vectors that fitting would have excluded."""
        # Mark the UDF nondeterministic, or predicate pushdown would evaluate it a second time.
        whiten_udf = arrow_udf(
            lambda rows: self._whiten(rows), "array<double>"
        ).asNondeterministic()
        return whiten_udf(when(_is_valid_vector(vector, len(self.origin)), vector))

    def identity_error(
        self, vectors: DataFrame, vector_column: str = "embedding"
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity."""
        valid_vectors = _select_valid_vectors(vectors, vector_column, len(self.origin))
        rank = len(self.variances)
        covariance = _centred_moments(
            valid_vectors, np.zeros(rank), self._project
        ).covariance
        return float(abs(covariance - np.eye(rank)).max(initial=0))

    def _project(self, rows: np.ndarray) -> np.ndarray:
        return (
            (rows - self.origin - self.remainder)
            @ self.components
            / np.sqrt(self.variances)
        )

    def _whiten(self, vectors: pa.Array) -> pa.Array:
        whitened = self._project(_to_matrix(vectors.drop_null(), len(self.origin)))
        counts = vectors.is_valid().to_numpy(zero_copy_only=False) * len(self.variances)
        offsets = counts_to_offsets(counts).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=vectors.is_null()
        )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains no null or non-finite elements."""
    return forall(vector, lambda x: F.abs(x) < math.inf).eqNullSafe(True)


def fit_whitening(
    vectors: DataFrame,
    n_components: int | None = None,
    vector_column: str = "embedding",
) -> Whitening:
    """Fit up to `n_components` principal components on all rows, scanning the input three times.

    Vectors that are null or contain a null or non-finite element are excluded, as are those whose
    length is not the most frequent one (ties go to the greater length). Duplicate vectors are all
    counted; deduplicate first if they should not add weight. Zero-variance directions cannot be
    scaled and are dropped, so fewer than two distinct vectors give no components. Components with
    equal variances form an arbitrary basis of their subspace. Each component's sign is chosen so
    that its largest-magnitude entry is positive.
    """
    stats = moments(vectors, vector_column)
    variances, components = compute_refined_eigenpairs(stats.covariance)
    total_variance = float(np.trace(stats.covariance))
    selected = np.flatnonzero(variances > len(variances) * EPSILON * total_variance)[
        :n_components
    ]
    signs = [np.sign(max(component, key=abs)) for component in components.T[selected]]
    components = components[:, selected] * signs
    return Whitening(
        stats.n,
        stats.origin,
        stats.remainder,
        components,
        variances[selected],
        total_variance,
    )


def moments(vectors: DataFrame, vector_column: str = "embedding") -> Moments:
    """Compute the moments of the finite vectors that have the most frequent length."""
    vector = column_named(vector_column)
    length_counts = (
        vectors.where(is_finite(vector)).groupBy(size(vector).alias("dims")).count()
    )
    dims, n = length_counts.orderBy(desc("count"), desc("dims")).first() or (0, 0)
    valid_vectors = _select_valid_vectors(vectors, vector_column, dims)
    origin = _sum_over_batches(valid_vectors, partial(np.sum, axis=0), (dims,)) / max(
        n, 1
    )
    return _centred_moments(valid_vectors, origin)


def _centred_moments(
    vectors: DataFrame,
    origin: np.ndarray,
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Moments:
    """Compute the moments of the transformed vectors, whose mean should be close to `origin`."""

    def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
        # Append a column of ones so that the same product also yields the count and the sums.
        centred = np.column_stack([transform(rows) - origin, np.ones(len(rows))])
        return centred.T @ centred

    sums = _sum_over_batches(
        vectors, compute_gram_matrix, (len(origin) + 1, len(origin) + 1)
    )
    n = int(sums[-1, -1])
    means = sums / max(n, 1)
    remainder = means[-1, :-1]
    return Moments(
        n, origin, remainder, means[:-1, :-1] - np.outer(remainder, remainder)
    )


def _sum_over_batches(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    return sum_batch_arrays(
        vectors, lambda batch: batch_fn(_to_matrix(batch[0], len(batch[0][0]))), shape
    )


def _is_valid_vector(vector: Column, dims: int) -> Column:
    return is_finite(vector) & (size(vector) == dims)


def _select_valid_vectors(
    vectors: DataFrame, vector_column: str, dims: int
) -> DataFrame:
    vector = column_named(vector_column)
    return vectors.where(_is_valid_vector(vector, dims)).select(vector.alias("vector"))


def _to_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dims)
