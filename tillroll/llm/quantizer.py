"""Coarse inverted lists with product-quantised residuals, for unit vectors.

The lists form an inverted multi-index (Babenko and Lempitsky, 2012): each half of a vector has its
own centroids and each pair of centroids defines a list, so a few thousand centroids give millions
of lists. A vector's residual from its list's centroid is encoded with one byte per subspace (Jégou
et al., "Product Quantization for Nearest Neighbor Search", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_LLOYD_STEPS = 8
_TRAINING_ROWS_PER_CENTROID = 32
_CALIBRATION_PAIRS = 2000
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class Quantizer:
    """Coarse centroids for the two vector `halves`, and PQ `codebooks` for the residual subspaces."""

    halves: tuple[np.ndarray, ...]
    codebooks: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, subspace_dims: int) -> Quantizer:
        """Fit a quantizer with about `n_lists` lists using k-means. `sample` must be shuffled."""
        centroids_per_half = min(
            math.ceil(math.sqrt(n_lists)), math.ceil(len(sample) / 8)
        )
        coarse = cls(
            tuple(_k_means(half, centroids_per_half) for half in _split(sample, 2))
        )
        residuals = sample - coarse.centres(coarse.nearest_lists(sample, 1)[:, 0])
        subspaces = _split(residuals, math.ceil(sample.shape[1] / subspace_dims))
        return cls(
            coarse.halves,
            tuple(_k_means(subspace, _CODEBOOK_SIZE) for subspace in subspaces),
        )

    @property
    def n_lists(self) -> int:
        return len(self.halves[0]) * len(self.halves[1])

    def centres(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the centroid of each given inverted list."""
        first, second = np.divmod(list_ids, len(self.halves[1]))
        return np.hstack([self.halves[0][first], self.halves[1][second]])

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the IDs of each vector's `k` nearest lists, ordered by increasing distance."""
        # A list can only be in the top k if the product of its two centroid ranks is at most k.
        ranks = np.arange(1, min(k, len(self.halves[0])) + 1)
        candidate_ranks = np.nonzero(np.outer(ranks, ranks) <= k)
        results = []
        for chunk in _split_into_chunks(vectors):
            list_ids, distances = 0, 0
            for half, centroids, rank in zip(
                _split(chunk, 2), self.halves, candidate_ranks
            ):
                centroid_distances = _squared_distances(half, centroids)
                nearest = np.argsort(centroid_distances, axis=1, kind="stable")[:, rank]
                list_ids = list_ids * len(centroids) + nearest
                distances = distances + np.take_along_axis(
                    centroid_distances, nearest, axis=1
                )
            top_k = np.argsort(distances, axis=1, kind="stable")[:, :k]
            results.append(np.take_along_axis(list_ids, top_k, axis=1))
        return np.concatenate(results)

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate how many lists to probe to achieve `recall` for neighbours at exactly `cosine`.

        Synthetic neighbours are generated by rotating sample vectors towards other sample vectors
        by the corresponding angle.
        """
        pair_indices = np.random.default_rng(0).integers(
            len(sample), size=(2, _CALIBRATION_PAIRS)
        )
        vectors, targets = sample[pair_indices]
        orthogonal = targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-6)
        neighbour_lists = self.nearest_lists(
            cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal, 1
        )
        n_probes = 1
        while True:
            n_probes = min(4 * n_probes, self.n_lists)
            recall_at_k = (
                (self.nearest_lists(vectors, n_probes) == neighbour_lists)
                .mean(axis=0)
                .cumsum()
            )
            if recall_at_k[-1] >= recall or n_probes == self.n_lists:
                return min(int(np.searchsorted(recall_at_k, recall)) + 1, n_probes)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes and L2 reconstruction error."""
        residuals = vectors - self.centres(list_ids)
        subspaces = _split(residuals, len(self.codebooks))
        codes = [
            _nearest_centroids(subspace, codebook)
            for subspace, codebook in zip(subspaces, self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return np.array(codes, np.uint8).T, np.linalg.norm(residuals - decoded, axis=1)

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances between a list's encoded vectors and unquantised queries.

        Uses lookup tables. The result has one row per encoded vector and one column per query.
        """
        residuals = _split(
            queries - self.centres(np.array([list_id])), len(self.codebooks)
        )
        squared = np.zeros((len(codes), len(queries)), np.float32)
        for subspace, codebook, code in zip(residuals, self.codebooks, codes.T):
            squared += _squared_distances(codebook, subspace)[code]
        return np.sqrt(squared.clip(0))


def _split(vectors: np.ndarray, n_parts: int) -> list[np.ndarray]:
    return np.array_split(vectors, n_parts, axis=1)


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_CHUNK_ROWS, len(vectors), _CHUNK_ROWS))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    nearest = [
        (half_sq_norms - chunk @ centroids.T).argmin(axis=1)
        for chunk in _split_into_chunks(vectors)
    ]
    return np.concatenate(nearest)


def _k_means(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    sample = np.ascontiguousarray(
        sample[: max(n_clusters, _CODEBOOK_SIZE) * _TRAINING_ROWS_PER_CENTROID]
    )
    centroids = sample[:n_clusters].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
