"""Tests for k-means, cluster quality metrics and clustering jobs against brute-force references."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postlens.models.arrays import to_list_array
from postlens.models.cluster_quality import compute_silhouettes
from postlens.queries import clusters
from postlens.sources.tables import (
    CLUSTER_CENTROIDS,
    LSA_TERMS,
    POST_CLUSTERS,
    POST_VECTORS,
    POSTS_CLEAN,
)
from tests.helpers import (
    NOW,
    collect_by_post_id,
    make_df,
    collect_records,
    run_sql,
    make_vector,
)


def load_embeddings(snapshot):
    return np.array(
        run_sql(
            "SELECT embedding FROM post_vectors WHERE embedding IS NOT NULL", snapshot
        )[0].to_pylist()
    )


def make_vector_rows(*points):
    return [
        {"post_id": f"p{n}", "embedding": point and make_vector(*point)}
        for n, point in enumerate(points)
    ]


def squared_distances(points, centroids):
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def update_centroids(points, centroids, labels):
    return np.array(
        [
            points[labels == n].mean(axis=0) if n in labels else centroid
            for n, centroid in enumerate(centroids)
        ]
    )


def best_inertia_of_ten(points, k):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        distances = squared_distances(points, centroids)[:, 0]
        while len(centroids) < k:
            centroids.append(rng.choice(points, p=distances / distances.sum()))
            distances = np.minimum(
                distances, squared_distances(points, centroids[-1:])[:, 0]
            )
        centroids, previous = np.array(centroids), None
        while not np.array_equal(centroids, previous):
            labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
                axis=1
            )
            centroids, previous = update_centroids(points, centroids, labels), centroids
        inertias.append(((points - centroids[labels]) ** 2).sum())
    return min(inertias)


def test_kmeans_inertia_is_close_to_best_of_ten_restarts(spark, medium_snapshot):
    points = load_embeddings(medium_snapshot)
    best_inertia = {k: best_inertia_of_ten(points, k) for k in (8, 12, 15, 20)}
    assignments = collect_by_post_id(
        clusters.fit_kmeans(spark, medium_snapshot)
    ).values()
    assert (len(assignments), {row["cluster_id"] for row in assignments}) == (
        len(points),
        set(range(12)),
    )
    assert sum(row["sq_distance"] for row in assignments) <= 1.08 * best_inertia[12]

    sweep = collect_records(clusters.cluster_count_sweep(spark, medium_snapshot))
    assert {row["k"]: row["inertia"] for row in sweep} == pytest.approx(
        best_inertia, rel=0.1
    )
    for row in sweep:
        assert sum(row["sizes"]) == row["n_vectors"] == len(points)
        assert row["sizes"] == sorted(row["sizes"], reverse=True)


@pytest.mark.parametrize(("small_topic", "noise"), [(12, 0.001), (6, 0.0005)])
def test_kmeans_recovers_small_clusters_in_imbalanced_data(
    spark, tmp_path, small_topic, noise
):
    rng = np.random.default_rng(small_topic)
    topics = np.concatenate(
        [
            np.repeat([8, 9, 10, 11], small_topic),
            rng.integers(0, 8, 60_000 - 4 * small_topic),
        ]
    )
    points = np.eye(12, 300, dtype=np.float32)[topics] + noise * rng.standard_normal(
        (60_000, 300), np.float32
    )
    vectors = pa.table(
        {
            "post_id": [f"p{n}" for n in range(60_000)],
            "embedding": to_list_array(points),
        }
    )
    pq.write_table(vectors, tmp_path / "post_vectors.parquet", row_group_size=10_000)
    true_inertia = sum(
        points[topics == n].var(axis=0, dtype=float).sum() * (topics == n).sum()
        for n in range(12)
    )

    assert (
        clusters.fit_kmeans(spark, str(tmp_path))
        .groupBy()
        .sum("sq_distance")
        .first()[0]
        <= 1.001 * true_inertia
    )
    sweep = {
        row.k: row.inertia
        for row in clusters.cluster_count_sweep(spark, str(tmp_path)).collect()
    }
    merged_inertia = true_inertia + 2 * 4 * small_topic
    assert sweep == pytest.approx(
        {8: merged_inertia, 12: true_inertia, 15: true_inertia, 20: true_inertia},
        rel=0.02,
    )


def test_cluster_job_assigns_every_vector_on_refit(spark, medium_snapshot):
    rows = collect_by_post_id(clusters.cluster_job(spark, medium_snapshot))
    stored = run_sql(
        "FROM post_vectors WHERE embedding IS NOT NULL", medium_snapshot
    ).to_pydict()
    assert rows.keys() == set(stored["post_id"])
    assert {(row["refit"], row["assigned_at"]) for row in rows.values()} == {
        (True, NOW)
    }
    points = np.array(stored["embedding"])
    labels = np.array([rows[post_id]["cluster_id"] for post_id in stored["post_id"]])
    centroids = update_centroids(points, np.zeros((12, 300)), labels)
    assert ((points - centroids[labels]) ** 2).sum() <= 1.08 * best_inertia_of_ten(
        points, 12
    )


@pytest.mark.parametrize("kind", ["medium", "awkward"])
def test_refinement_matches_ten_lloyd_iterations(spark, request, kind):
    snapshot = request.getfixturevalue(f"{kind}_snapshot")
    points = load_embeddings(snapshot)
    stored = run_sql("FROM cluster_centroids ORDER BY cluster_id", snapshot)
    centroids = initial_centroids = np.array(stored["centroid"].to_pylist())
    for _ in range(10):
        centroids = update_centroids(
            points, centroids, squared_distances(points, centroids).argmin(axis=1)
        )
    distances = squared_distances(points, centroids)

    actual = (
        clusters.refine_centroids(spark, snapshot)
        .toArrow()
        .sort_by("cluster_id")
        .to_pydict()
    )
    assert actual["cluster_id"] == stored["cluster_id"].to_pylist()
    assert np.array(actual["centroid"]) == pytest.approx(centroids)
    assert actual["shift"] == pytest.approx(
        np.linalg.norm(centroids - initial_centroids, axis=1)
    )
    assert actual["n_posts"] == list(
        np.bincount(distances.argmin(axis=1), minlength=len(centroids))
    )
    assert actual["inertia"] == pytest.approx(
        np.bincount(distances.argmin(axis=1), distances.min(axis=1), len(centroids))
    )


@pytest.mark.parametrize(
    "members",
    [
        {0: [(0, 0), (0, 0), (1, 2), (3, 1)], 7: [(5, 5), (4, 6), (1, 2)], 9: [(9, 9)]},
        {0: [(0.1, 0.7)] * 3, 1: [(0.1, 0.7)] * 7},
        {3: [(1, 0), (0, 1)]},
    ],
    ids=["mixed", "all equal", "one cluster"],
)
def test_silhouettes_match_pairwise_reference(spark, members):
    labels = np.array([label for label, group in members.items() for _ in group])
    points = [point for group in members.values() for point in group]
    pairwise_distances = squared_distances(np.array(points), np.array(points))

    def reference_silhouette(distances, label):
        inter_cluster = [
            distances[labels == other].mean() for other in members if other != label
        ]
        if len(members[label]) == 1 or not inter_cluster or not distances.any():
            return 0
        intra_cluster = distances[labels == label].sum() / (len(members[label]) - 1)
        return (min(inter_cluster) - intra_cluster) / max(
            min(inter_cluster), intra_cluster
        )

    assignments = [
        {"post_id": f"p{n}", "cluster_id": label}
        for n, label in enumerate([*labels, 99])
    ]
    actual_df = compute_silhouettes(
        make_df(spark, POST_VECTORS, make_vector_rows(*points, None)),
        make_df(spark, POST_CLUSTERS, assignments),
    )
    point_silhouettes = np.array(
        list(map(reference_silhouette, pairwise_distances, labels))
    )
    assert {
        row.cluster_id: row.silhouette for row in actual_df.collect()
    } == pytest.approx(
        {label: point_silhouettes[labels == label].mean() for label in members}
    )
