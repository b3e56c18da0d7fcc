"""Queries that fit, assign and evaluate topic clusters."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.defaults import N_CLUSTERS
from postlens.models import cluster_quality
from postlens.models.kmeans import Centroids, fit_clusterings
from postlens.operators.backlog import filter_pending
from postlens.plans import cluster, upserts
from postlens.queries.inputs import (
    RUN_TIME,
    read_table,
    read_tables,
    table_with_actions,
    create_scratch_store,
)
from postlens.sources.tables import CLUSTER_CENTROIDS, POST_CLUSTERS, POST_VECTORS


def cluster_job(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the assignments that a run merges into the cluster table, and whether it refitted the centroids."""
    run = cluster.cluster_job(create_scratch_store(spark, folder), run_time)
    return run.rows.selectExpr(
        "post_id", f"{run.refit} AS refit", "cluster_id", "assigned_at"
    )


def fit_kmeans(
    spark: SparkSession, folder: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Fit k-means, save and reload the centroids, and assign each vector to the nearest one."""
    vectors = read_table(spark, folder, POST_VECTORS)
    store = create_scratch_store(spark)
    with store.step("fit clusters") as step:
        for fit in fit_clusterings(vectors, [n_clusters]):
            step.replace(
                CLUSTER_CENTROIDS, fit.centroids().to_table(spark, vectors.count())
            )
    return Centroids.from_table(store.read(CLUSTER_CENTROIDS)).assign(vectors)


def assign_pending_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each unclustered vector to its nearest saved centroid."""
    vectors, clusters, centroids_df = read_tables(
        spark, folder, POST_VECTORS, POST_CLUSTERS, CLUSTER_CENTROIDS
    )
    return Centroids.from_table(centroids_df).assign(filter_pending(vectors, clusters))


def upsert_clusters(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reassign all vectors to the saved centroids and return the cluster table, flagging changed assignments."""
    store = create_scratch_store(spark, folder)
    old_assignments = store.read(POST_CLUSTERS).selectExpr(
        "post_id", "cluster_id AS old_cluster_id"
    )
    centroids = Centroids.from_table(store.read(CLUSTER_CENTROIDS))
    upserts.upsert_clusters(store, centroids.assign(store.read(POST_VECTORS)), run_time)
    joined = table_with_actions(store, POST_CLUSTERS, "confirmed").join(
        old_assignments, "post_id", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (action)",
        "if(cluster_id <> old_cluster_id, 'moved', action) AS action",
    )


def refine_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the saved centroids with ten iterations on the current vectors, preserving cluster ids."""
    vectors, centroids_df = read_tables(spark, folder, POST_VECTORS, CLUSTER_CENTROIDS)
    return cluster_quality.refine_saved_centroids(
        vectors, Centroids.from_table(centroids_df)
    )


def cluster_count_sweep(
    spark: SparkSession, folder: str, counts: Sequence[int] = (8, 12, 15, 20)
) -> DataFrame:
    """Compute inertia and cluster sizes for each candidate cluster count, to choose k for the cluster job."""
    return cluster_quality.sweep_cluster_counts(
        read_table(spark, folder, POST_VECTORS), counts
    )


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dispersion and silhouette score of each stored cluster."""
    return cluster_quality.compute_silhouettes(
        *read_tables(spark, folder, POST_VECTORS, POST_CLUSTERS)
    )
