import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    by_id,
    reference_components,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm.embedding_dedup import (
    IndexSettings,
    find_embedding_duplicates,
    measure_recall,
)
from tillroll.llm.quantizer import Quantizer
from tillroll.llm.queries import duplicate_embeddings
from tillroll.sources.workspace import materialize

SMALL_TILES = IndexSettings(
    sample_rows=1500, list_rows=40, shard_values=4000, tile_members=64, tile_queries=256
)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_high_recall_and_no_false_positives_near_threshold(spark, as_if_large):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(1200, 48)))
    cluster = rotate_vectors(
        rng, np.repeat(originals[:1], 150, axis=0), np.full(150, 0.998)
    )
    neighbors = rotate_vectors(rng, originals[1:], rng.uniform(0.88, 0.93, 1199))
    vectors = np.vstack([cluster, cluster[:30], 7 * originals, neighbors]).astype(
        np.float32
    )
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    embeddings = with_conflicting_columns(spark.createDataFrame(table).coalesce(2))
    duplicates = materialize(find_embedding_duplicates(embeddings, 0.9, SMALL_TILES))
    actual = by_id(duplicates)

    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    for n, degree in enumerate(adjacency.sum(axis=1)):
        missed = n > 180 and actual[n] == (n, 0, n, True)
        assert missed or actual[n] == (n, degree, components[n], components[n] == n)
    n_links = np.array([actual[n].n_links for n in range(len(vectors))])
    assert n_links[181:].sum() >= 0.93 * adjacency[181:].sum()
    recall = measure_recall(embeddings, duplicates, query_every=10, block_queries=150)
    assert recall == n_links[::10].sum() / adjacency[::10].sum()


def test_job_finds_near_duplicates_injected_into_sample_table(
    spark, large_dir, tmp_path
):
    rng = np.random.default_rng(3)
    originals = l2_normalize(
        np.array([row["embedding"] for row in read_table_rows(large_dir, "embeddings")])
    )
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, np.full(len(originals), 0.9001))]
    ).astype(np.float32)
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = by_id(duplicate_embeddings(spark, str(tmp_path)))
    unit_vectors = l2_normalize(vectors.astype(float))
    true_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    n_links = np.array([actual[n].n_links for n in range(len(vectors))])
    assert (
        n_links <= true_links
    ).all() and n_links.sum() >= 0.93 * true_links.sum() >= len(originals)
    for n, row in actual.items():
        assert row.component_id == (n % len(originals) if row.n_links else n)


def test_degenerate_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    unmatched = [None, [], [0.0] * 4, [0.0] * 4, [1.0, None, 0.0, 0.0], [1.0, 0.0]]
    unmatched += [
        [value, 0.0, 0.0, 0.0]
        for value in (math.nan, math.nan, math.inf, -math.inf, -1.0)
    ]
    rows = [
        (-3, [1e300, 0.0, 0.0, 0.0]),
        (-2, [9.0, 3.0, 3.0, 1.0]),
        (-2, [9.0, 3.0, 3.0, 1.0]),
        (-2, None),
        (-1, [8e-300, 4e-300, 4e-300, 2e-300]),
        (None, [1.0, 0.0, 0.0, 0.0]),
        *enumerate(unmatched),
    ]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    chain = [(-3, 1, -3, True), (-2, 2, -3, False), (-1, 1, -3, False)]
    expected = chain + [(n, 0, n, True) for n in range(len(unmatched))]
    assert_same_rows(find_embedding_duplicates(embeddings), expected)
    assert find_embedding_duplicates(embeddings.limit(0)).collect() == []


def test_exact_duplicates_share_link_count_and_component(spark, as_if_large):
    rows = list(enumerate([[1.0, 0.1], *[[1.0, 0.0]] * 60, [0.0, 1.0]]))
    actual = find_embedding_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert_same_rows(
        actual, [*((n, 60, 0, n == 0) for n in range(61)), (61, 0, 61, True)]
    )


def test_matches_vectors_within_each_dimensionality(spark):
    vectors = [*np.eye(4).tolist(), [1.0, 0.1, 0.0, 0.0]]
    vectors += [
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.1],
        [2.0],
        [3.0],
        [-1.0],
        [1.0] * 3,
        [1.0] * 3,
    ]
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    embeddings = spark.createDataFrame(table).coalesce(2)
    groups = [[0, 4], [1], [2], [3], [5, 6, 7], [8, 9], [10], [11, 12]]
    duplicates = materialize(find_embedding_duplicates(embeddings))
    expected = [
        (n, len(group) - 1, group[0], n == group[0]) for group in groups for n in group
    ]
    assert_same_rows(duplicates, expected)
    assert (
        measure_recall(embeddings, duplicates.where("vec_id < 5"), query_every=1)
        == 2 / 12
    )


def test_quantized_distances_are_within_reported_error():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(2000, 21))).astype(
        np.float32
    )
    quantizer = Quantizer.fit(vectors[:1000], n_lists=25, subspace_dims=8)
    probes = quantizer.nearest_lists(vectors, 6)
    centroids = quantizer.centres(np.arange(quantizer.n_lists))
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        np.take_along_axis(centroid_distances, probes, 1),
        np.sort(centroid_distances)[:, :6],
    )

    members = vectors[probes[:, 0] == 3]
    codes, errors = quantizer.encode(members, np.full(len(members), 3))
    exact_distances = np.linalg.norm(members[:, None] - vectors, axis=2)
    assert (
        abs(quantizer.distances(vectors, 3, codes) - exact_distances)
        <= errors[:, None] + 2e-3
    ).all()
