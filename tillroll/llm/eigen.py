"""Symmetric eigendecomposition, computed in single precision and refined in double precision.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition" (2018). It takes four matrix multiplications per step and converges quadratically.
It cannot resolve eigenvalues that are closer than the current error, so, as in Part II (2019),
each such cluster is shifted by its midpoint to widen the relative gaps and solved separately.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Eigenvalues are clustered unless their gap exceeds this multiple of the error.
_SEPARATION_FACTOR = 100


def compute_refined_eigenpairs(
    matrix: np.ndarray, tol: float | None = None
) -> tuple[np.ndarray, ...]:
    """Return descending eigenvalues and unit eigenvectors (as columns) to double precision.

    Eigenvalues that differ by less than `tol` are treated as equal and get an arbitrary orthonormal
    basis of their shared eigenspace. `tol` defaults to the rounding error of the matrix.
    """
    max_abs = abs(matrix).max(initial=0)
    tol = (
        EPSILON * np.linalg.norm(matrix / (max_abs or 1)) * max_abs
        if tol is None
        else tol
    )
    if max_abs <= tol:
        return _sort_descending(np.diag(matrix), np.eye(len(matrix)))
    # Scaling by a power of two is exact and prevents single-precision overflow.
    scale = np.ldexp(1.0, np.frexp(max_abs)[1])
    matrix, tol = matrix / scale, tol / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    best_vectors, best_error = vectors, np.inf
    while True:
        values, refined_vectors, error = refinement_step(matrix, vectors)
        # Stop when a step no longer halves the error, as only rounding error remains.
        if not error < best_error / 2:
            break
        best_vectors, best_error = vectors, error
        values, vectors = _sort_descending(values, _orthonormalize(refined_vectors))
        for cluster in _clusters(values, _min_eigengap(values, error)):
            vectors[:, cluster] = _solve_cluster_subspace(
                matrix, vectors[:, cluster], values[cluster], tol
            )
    best_vectors = _orthonormalize(best_vectors)
    return _sort_descending(
        scale * (best_vectors * (matrix @ best_vectors)).sum(axis=0), best_vectors
    )


def refinement_step(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return estimated eigenvalues, refined eigenvectors and the maximum error before the step.

    Vectors whose eigenvalues are too close to resolve are only orthonormalized.
    """
    gram_residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ (matrix @ vectors)
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(gram_residual))
    error = (
        abs(projected - np.diag(values)).max()
        + abs(values).max() * abs(gram_residual).max()
    )
    gaps = values - values[:, None]
    is_separated = abs(gaps) > _min_eigengap(values, error)
    correction = np.divide(
        projected + values * gram_residual,
        gaps,
        out=gram_residual / 2,
        where=is_separated,
    )
    return values, vectors + vectors @ correction, error


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    """Restore orthonormality after a large correction.

    Uses Newton-Schulz iteration, which converges quadratically.
    """
    while True:
        gram_residual = np.eye(len(vectors)) - vectors.T @ vectors
        vectors = vectors + vectors @ gram_residual / 2
        if not abs(gram_residual).max() > np.sqrt(EPSILON) / len(vectors):
            return vectors


def _min_eigengap(values: np.ndarray, error: float) -> float:
    """Return the gap above which two eigenvalues count as separated.

    A step divides rounding errors by the gaps, and the square of that ratio must stay negligible.
    """
    return max(_SEPARATION_FACTOR * error, np.sqrt(EPSILON) * abs(values).max())


def _clusters(values: np.ndarray, min_gap: float) -> list[np.ndarray]:
    groups = np.split(
        np.arange(len(values)), 1 + np.flatnonzero(-np.diff(values) > min_gap)
    )
    return [group for group in groups if len(group) > 1]


def _solve_cluster_subspace(
    matrix: np.ndarray, basis: np.ndarray, values: np.ndarray, tol: float
) -> np.ndarray:
    """Rotate a cluster's basis onto the eigenvectors of the shifted matrix in its subspace."""
    block = basis.T @ (matrix @ basis - (values[0] + values[-1]) / 2 * basis)
    return basis @ compute_refined_eigenpairs((block + block.T) / 2, tol)[1]


def _sort_descending(
    values: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
