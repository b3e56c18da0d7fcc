"""Clustering evaluation: sweeps over the number of clusters, centroid drift, and silhouette scores."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.models.arrays import (
    collect_bounded,
    squared_norms,
    to_list_array,
    to_matrix,
)
from postlens.models.blocks import Block, cached_blocks
from postlens.models.kmeans import (
    MAX_CLUSTERS,
    VECTORS_PER_BLOCK,
    Centroids,
    ClusterSums,
    fit_clusterings,
    moments,
    refine,
)

_SWEEP_SCHEMA = pa.schema(
    {
        "k": pa.int32(),
        "n_vectors": pa.int64(),
        "inertia": pa.float64(),
        "sizes": pa.list_(pa.int64()),
    }
)
_SILHOUETTE_SCHEMA = (
    "cluster_id bigint, n_posts bigint, spread double, silhouette double"
)
_RELATIVE_TOLERANCE = 1e-12


def sweep_cluster_counts(
    vectors: DataFrame, cluster_counts: Sequence[int]
) -> DataFrame:
    """Fit k-means for each `k` and return its inertia and non-empty cluster sizes, largest first."""
    rows = [
        {
            "k": k,
            "n_vectors": clustering.sizes.sum(),
            "inertia": clustering.inertia.sum(),
            "sizes": sorted(clustering.sizes[clustering.sizes > 0], reverse=True),
        }
        for k, clustering in zip(
            cluster_counts, fit_clusterings(vectors, cluster_counts), strict=False
        )
    ]
    return vectors.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _SWEEP_SCHEMA)
    )


def refine_saved_centroids(
    vectors: DataFrame, saved_centroids: Centroids, iterations: int = 10
) -> DataFrame:
    """Run `kmeans.refine` and return each cluster's size, inertia, new `centroid` and `shift` from the saved one."""
    refined = refine(vectors, saved_centroids, iterations)
    columns = {
        "cluster_id": saved_centroids.ids,
        "n_posts": refined.sizes,
        "inertia": refined.inertia,
        "shift": np.sqrt(squared_norms(refined.centres - saved_centroids.centres)),
        "centroid": to_list_array(refined.centres),
    }
    return vectors.sparkSession.createDataFrame(pa.table(columns))


def compute_silhouettes(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each cluster's variance (`spread`) and mean `silhouette` using squared Euclidean distance.

    A vector's mean squared distance to a cluster equals its squared distance to the centroid plus the
    cluster's variance, so two passes give the exact result without computing pairwise distances.
    """
    spark = vectors.sparkSession
    embedded = vectors.filter("embedding IS NOT NULL")
    cluster_ids = np.sort(
        collect_bounded(
            assignments.select("cluster_id").distinct(), MAX_CLUSTERS, "clusters"
        )[0]
    )
    width_row = embedded.selectExpr("size(embedding) AS width").first()
    if width_row is None or not len(cluster_ids):
        return spark.createDataFrame([], _SILHOUETTE_SCHEMA)

    def pack_batch(batch: pa.RecordBatch) -> Iterator[Block]:
        for start in range(0, len(batch), VECTORS_PER_BLOCK):
            chunk = batch.slice(start, VECTORS_PER_BLOCK)
            yield to_matrix(chunk["embedding"]), np.searchsorted(
                cluster_ids, chunk["cluster_id"]
            )

    def add_moments(total: np.ndarray, block: Block) -> None:
        total += moments(block[0].astype(np.float64), block[1], len(cluster_ids))

    def add_silhouettes(total: np.ndarray, block: Block) -> None:
        total += np.bincount(
            block[1],
            _silhouette_samples(block[0].astype(np.float64), block[1], sums),
            len(cluster_ids),
        )

    with cached_blocks(
        embedded.join(assignments, "post_id").select("embedding", "cluster_id"),
        pack_batch,
    ) as blocks:
        sums = ClusterSums.from_matrix(
            blocks.sum(add_moments, (len(cluster_ids), 2 + width_row.width))
        )
        score_totals = blocks.sum(add_silhouettes, (len(cluster_ids),))

    columns = [
        cluster_ids,
        sums.sizes.astype(np.int64),
        _cluster_variances(sums),
        score_totals / sums.sizes.clip(min=1),
    ]
    table = pa.table(columns, names=["cluster_id", "n_posts", "spread", "silhouette"])
    return spark.createDataFrame(table).filter("n_posts > 0")


def _cluster_variances(sums: ClusterSums) -> np.ndarray:
    return sums.inertia(sums.means(if_empty=0)) / sums.sizes.clip(min=1)


def _silhouette_samples(
    points: np.ndarray, labels: np.ndarray, sums: ClusterSums
) -> np.ndarray:
    norm_terms = squared_norms(points)[:, None] + sums.squares / sums.sizes.clip(min=1)
    distances = norm_terms - 2 * (points @ sums.means(if_empty=0).T)
    distances[distances <= _RELATIVE_TOLERANCE * norm_terms] = 0

    rows = np.arange(len(points))
    cluster_sizes = sums.sizes[labels]
    intra_dist = (
        distances[rows, labels] * cluster_sizes / (cluster_sizes - 1).clip(min=1)
    )
    distances[rows, labels] = np.inf
    inter_dist = distances[:, sums.sizes > 0].min(axis=1)

    denominator = np.maximum(intra_dist, inter_dist)
    is_defined = (cluster_sizes > 1) & np.isfinite(inter_dist) & (denominator > 0)
    return np.divide(
        inter_dist - intra_dist,
        denominator,
        out=np.zeros(len(points)),
        where=is_defined,
    )
