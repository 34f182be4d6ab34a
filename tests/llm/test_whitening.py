import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import by_id, with_conflicting_columns
from tillroll.llm import eigen
from tillroll.llm.whitening import fit_whitening

SPECTRA = {
    "well apart": np.arange(1.0, 41),
    "closer than single precision": [9, *(1 + 1e-9 * np.arange(20)), 0.1],
    "closer than a step can part": [
        *(1 + 1e-11 * np.arange(10)),
        *np.linspace(0, 0.9, 50),
    ],
    "clusters within clusters": [
        5,
        5 + 1e-7,
        5 + 1e-7 + 1e-13,
        3,
        3,
        3,
        1,
        1 - 1e-10,
        0,
        0,
    ],
    "over fifteen orders": 10 ** -np.linspace(0, 15, 64),
    "beyond single precision's range": 1e200 * np.arange(1.0, 9),
    "many and evenly spaced": np.linspace(0, 1, 600),
    "all equal": np.ones(30),
    "one": [3.0],
}


def make_matrix_with_spectrum(eigenvalues) -> tuple[np.ndarray, np.ndarray]:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def create_embeddings_df(spark, vectors):
    table = pa.table(
        {
            "vec_id": pa.array(range(len(vectors)), pa.int64()),
            "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(2))


def collect_whitened_vectors(whitening, embeddings_df) -> list:
    rows_by_id = by_id(
        embeddings_df.select("vec_id", whitening.apply(col("embedding")))
    )
    return [rows_by_id[vec_id][1] for vec_id in range(len(rows_by_id))]


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_refined_eigenpairs_are_accurate_to_double_precision(spectrum):
    expected = np.sort(SPECTRA[spectrum])[::-1]
    matrix, _ = make_matrix_with_spectrum(expected)
    eigenvalues, eigenvectors = eigen.compute_refined_eigenpairs(matrix)
    assert abs(eigenvalues - expected).max() < 1e-14 * expected[0]
    assert (
        abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * expected[0]
    )
    assert abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-14


def test_resolves_eigenvalue_gaps_across_magnitudes():
    rng = np.random.default_rng(2)
    for dims in range(2, 66):
        gaps = 10 ** -rng.uniform(0, 17, dims)
        matrix, _ = make_matrix_with_spectrum(
            np.cumsum(gaps) / gaps.sum() if dims % 2 else gaps / gaps.max()
        )
        eigenvalues, eigenvectors = eigen.compute_refined_eigenpairs(matrix)
        assert abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-14
        assert abs(eigenvectors.T @ eigenvectors - np.eye(dims)).max() < 1e-14


def test_refinement_step_converges_quadratically():
    matrix, eigenvectors = make_matrix_with_spectrum(np.arange(1.0, 9))
    _, refined, _ = eigen.refinement_step(
        matrix, eigenvectors.astype(np.float32).astype(float)
    )
    assert (
        abs(refined - eigenvectors).max()
        < 1e-14
        < 1e-9
        < abs(eigenvectors.astype(np.float32) - eigenvectors).max()
    )


def test_clustered_eigenvalues_require_subspace_solves(monkeypatch):
    matrix, eigenvectors = make_matrix_with_spectrum([2, 1 + 2e-9, 1 + 1e-9, 1, 0.5])

    def compute_max_error() -> float:
        return abs(
            abs(eigenvectors.T @ eigen.compute_refined_eigenpairs(matrix)[1])
            - np.eye(5)
        ).max()

    assert compute_max_error() < 1e-5
    monkeypatch.setattr(eigen, "_clusters", lambda *_: [])
    assert compute_max_error() > 0.01


def test_whitening_matches_numpy_reference_with_large_offset(spark):
    rng = np.random.default_rng(1)
    base_vectors = np.round(
        rng.normal(size=(3000, 12)) @ rng.normal(size=(12, 12)) * 10
    )
    base_vectors[2000:] = base_vectors[0]
    embeddings_df = create_embeddings_df(spark, base_vectors + 2.0**40)
    whitening = fit_whitening(embeddings_df, n_components=5)

    variances, eigenvectors = np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    expected = (
        (base_vectors - base_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, :-6:-1]
    actual = np.array(collect_whitened_vectors(whitening, embeddings_df))
    assert abs(actual * np.sign(actual[0] * expected[0]) - expected).max() < 1e-11
    assert whitening.explained == pytest.approx(
        variances[:-6:-1] / variances.sum(), rel=1e-12
    )
    sums = [round(whitening.n * mean) for mean in whitening.mean]
    assert sums == [int(total) + 3000 * 2**40 for total in base_vectors.sum(axis=0)]
    assert whitening.identity_error(embeddings_df) < 1e-12
    subset_error = abs(np.cov(actual[:500].T, bias=True) - np.eye(5)).max()
    assert whitening.identity_error(
        embeddings_df.where("vec_id < 500")
    ) == pytest.approx(subset_error)


def test_whitening_skips_invalid_vectors_and_handles_tied_variances(spark):
    valid_vectors = [[x, y, 7.0] for x in (-2.0, 2.0) for y in (-2.0, 2.0)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        *([1.0, x, 1.0] for x in (math.nan, -math.inf)),
    ]
    embeddings_df = create_embeddings_df(spark, valid_vectors + invalid_vectors)
    whitening = fit_whitening(embeddings_df)
    assert (whitening.n, whitening.variances.tolist()) == (4, [4, 4])
    actual = collect_whitened_vectors(whitening, embeddings_df)
    assert np.allclose(np.cov(np.transpose(actual[:4]), bias=True), np.eye(2))
    assert actual[4:] == [None] * len(invalid_vectors)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    embeddings_df = create_embeddings_df(spark, vectors)
    whitening = fit_whitening(embeddings_df)
    assert collect_whitened_vectors(whitening, embeddings_df) == [[]] * len(vectors)
    assert (whitening.n, whitening.identity_error(embeddings_df)) == (len(vectors), 0)
