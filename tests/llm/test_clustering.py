"""Tests for k-means with Shallot search against a brute-force reference."""

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorpanel.llm import clustering, jobs, shallot
from factorpanel.llm.clustering import KMeansConfig, cluster_vectors
from factorpanel.llm.shallot import Bounds, prepare_centroids, reassign
from tests.helpers import INF, NAN, read_input_table, sorted_rows
from tests.llm.corpora import make_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def reference_report(rows: list[tuple], settings: KMeansConfig) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(settings.scale * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == settings.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            sha256(f"{settings.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def try_cast_long(value: int) -> int | None:
        return value if value < 2**63 else None

    vectors = np.array([vector for _, vector in valid_rows], object)
    centroids = np.array(
        [
            vector
            for _, vector in sorted(valid_rows, key=sampling_key)[: settings.clusters]
        ],
        object,
    )
    for iteration in range(settings.iterations + 1):
        sq_distances = np.array(
            [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        clusters, distances = sq_distances.argmin(axis=0), sq_distances.min(axis=0)
        for cluster_id in set(clusters) if iteration < settings.iterations else ():
            members = vectors[clusters == cluster_id]
            centroids[cluster_id] = members.sum(axis=0) // len(members)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertias = [
        try_cast_long(distances[clusters == cluster_id].sum())
        for cluster_id in range(len(centroids))
    ]
    return sorted_rows(
        (
            vec_id,
            int(n),
            try_cast_long(distance),
            inertias[n],
            try_cast_long(distances.sum()),
            digests[n],
        )
        for (vec_id, _), n, distance in zip(
            valid_rows, clusters, distances, strict=True
        )
    )


def make_initial_bounds(n: int) -> Bounds:
    return Bounds(
        np.zeros(n, np.int32), np.ones(n, np.int32), np.full(n, INF), np.zeros(n)
    )


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 6), (2, 3), (3, 50), (20, 1_000)]
)
def test_reassign_is_exact_and_bounds_hold_as_centroids_move(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-spread, spread, (2_000, dimensions))
    centroids = vectors[:12]
    bounds = make_initial_bounds(len(vectors))
    for _ in range(25):
        prev_centroids, prev_bounds = centroids, bounds
        centroids = centroids + rng.integers(-2, 3, centroids.shape) * (
            rng.random((12, 1)) < 0.3
        )
        bounds = reassign(
            vectors, prev_bounds, prepare_centroids(centroids, prev_centroids)
        )
        sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        order = np.argsort(sq_distances, kind="stable")
        distances = np.sqrt(np.sort(sq_distances))
        assert (bounds.cluster == order[:, 0]).all()
        reassigned = bounds.cluster != prev_bounds.cluster
        assert (bounds.second == order[:, 1])[reassigned].all()
        assert (bounds.upper >= distances[:, 0]).all() and (
            bounds.lower <= distances[:, 1]
        ).all()


def test_reassign_skips_most_distance_computations(monkeypatch):
    vectors = np.random.default_rng(1).integers(0, 10_000, (5_000, 2))
    initial = prepare_centroids(vectors[:100], vectors[:100])
    moved = prepare_centroids(vectors[:100] + 20, vectors[:100])
    bounds = reassign(vectors, make_initial_bounds(len(vectors)), initial)
    distance_counts = []

    def squared_distances_spy(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distance_counts.append(len(left))
        return ((left - right) ** 2).sum(axis=1)

    monkeypatch.setattr(shallot, "squared_distances", squared_distances_spy)
    reassign(vectors, bounds, moved)
    assert 0 < sum(distance_counts) < 2 * len(vectors)


def test_sample_clusters_match_reference_kmeans(spark, sample_dir):
    rows = sorted_rows(
        read_input_table(sample_dir, "embeddings").select(["vec_id", "embedding"])
    )
    assert sorted_rows(jobs.embedding_clusters(spark, sample_dir)) == reference_report(
        rows, KMeansConfig()
    )


def test_handles_ties_skew_and_empty_clusters(spark, without_broadcasts):
    vectors = (
        np.random.default_rng(2).integers(-3, 3, (400, 3)).tolist() + [[1, 1, 1]] * 300
    )
    rows = list(enumerate(vectors))
    settings = KMeansConfig(9, iterations=3, dimensions=3, scale=1)
    report = cluster_vectors(
        make_table(spark, rows, EMBEDDINGS_SCHEMA), settings
    ).report()
    assert sorted_rows(report) == reference_report(rows, settings)


@pytest.mark.parametrize(
    ("clusters", "largest"), [(1, 2), (3, 900), (3, 5e6), (3, 3e38), (50, 2)]
)
def test_handles_edge_case_rows(spark, clusters, largest):
    invalid = [None, [], [1.0], [1.0] * 9_000, [None, 1.0], [NAN, 1.0], [1.0, -INF]]
    valid = [[-0.001, 0.3], [-0.0, 1e-30], [largest, -largest], [0.5, 0.5], [-1.0, 0.7]]
    rows = [
        *enumerate(invalid + valid),
        (10, [0.5, 0.5]),
        (7, [9.0, 9.0]),
        (None, [0.2, 0.1]),
    ]
    colliding_columns = {
        name: F.lit(name) for name in ("cluster", "vector", "distance", "upper", "lot")
    }
    embeddings = make_table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        colliding_columns
    )
    settings = KMeansConfig(clusters, iterations=2, dimensions=2)
    assert sorted_rows(
        cluster_vectors(embeddings, settings).report()
    ) == reference_report(rows, settings)


def test_unpacks_mixed_width_vectors_from_one_batch():
    batches = [[[1, -32_767], [0, 32_767]], [[32_768, -5]], [[7, 8]], [[-(2**100), 3]]]
    packed = pa.concat_arrays(
        [clustering._pack_vectors(np.array(batch, object)) for batch in batches]
    )
    assert [len(vector) for vector in packed.to_pylist()] == [4, 4, 16, 4, 16]
    vectors = clustering._to_quantised_vectors(packed[1:], KMeansConfig(dimensions=2))
    assert vectors.tolist() == sum(batches, [])[1:]


def test_empty_input_returns_empty_report(spark):
    report = cluster_vectors(make_table(spark, [], EMBEDDINGS_SCHEMA)).report()
    assert report.isEmpty() and len(report.columns) == 6
