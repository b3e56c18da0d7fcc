"""Test the metric range join against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import queries
from postlens.llm.range_join import group_similar_vectors
from tests.llm.corpus import reference_connected_components, read_table_rows


def make_embeddings_df(spark, rows: list[tuple], dtype=pa.float32()):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(dtype))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors, "node": ids, "n_links": ids})
    )


def brute_force_range_join(rows: list[tuple], min_cosine: float = 0.95) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return sorted(
        (vec_id, n_links, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in degrees
    )


@pytest.mark.parametrize(
    ("width", "min_cosine", "tile_values"), [(6, 0.95, 600), (3, 0.998, 100_000)]
)
def test_edges_across_cells_and_tiles_are_counted_once(
    spark, width, min_cosine, tile_values
):
    rng = np.random.default_rng(width)
    vectors = rng.standard_normal((1800, width))
    vectors[:500] = vectors[0] + 0.05 * rng.standard_normal((500, width))
    vectors[500:600] = vectors[600:700].repeat(10, axis=0)[:100]
    vectors[700:] *= rng.uniform(0.01, 100, (1100, 1))
    rows = list(
        zip(
            rng.permutation(1800).tolist(),
            vectors.astype(np.float32).tolist(),
            strict=True,
        )
    )
    result_df = group_similar_vectors(
        make_embeddings_df(spark, rows),
        min_cosine,
        vectors_per_pivot=50,
        tile_values=tile_values,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_range_join(
        rows, min_cosine
    )


def test_groups_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    noisy_embedding_sql = (
        "transform(sequence(1, 8), n -> float(n + pmod(xxhash64(id, n), 1000) / 5000))"
    )
    embeddings_df = spark.range(100_000).selectExpr(
        "id AS vec_id", f"{noisy_embedding_sql} AS embedding"
    )
    # With tiles this small, an all-pairs comparison would replicate every vector a thousand times.
    result_df = (
        group_similar_vectors(embeddings_df, tile_values=800)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert result_df.collect() == [(99_999, 0, 100_000)]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0, 0, 0],
        [1, None, 0, 0, 0],
        [1, float("nan"), 0, 0, 0],
        [float("inf"), 0, 0, 0, 0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1, 0, 0, 0, 0]),
        (20, [1, 0, 0, 0, 0]),
        (20, [-1, 0, 0, 0, 0]),
    ]
    # Cosine similarity to vector 20 is exactly 19/20 for vector 21, and slightly lower for vector 22.
    rows += [
        (21, [19, 6, 1, 1, 1]),
        (22, [19, -6, -1, -1, -1.000001]),
        (23, [0, 1e300, 0, 0, 0]),
    ]
    rows += [(24, [0, 1e-300, 0, 0, 0]), (30, [1, 0]), (31, [2, 0]), (31, [2, 0])]
    singleton_rows = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None, 22]]
    paired_rows = [
        row
        for root in (20, 23, 30)
        for row in ((root, 1, root, True), (root + 1, 1, root, False))
    ]
    results = group_similar_vectors(
        make_embeddings_df(spark, rows, pa.float64())
    ).collect()
    assert Counter(map(tuple, results)) == Counter(singleton_rows + paired_rows)
    assert group_similar_vectors(make_embeddings_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_snapshot):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(small_snapshot, "embeddings")
    ]
    assert sorted(
        map(tuple, queries.embedding_near_dedup(spark, small_snapshot).collect())
    ) == brute_force_range_join(rows)
