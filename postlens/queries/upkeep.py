"""Store maintenance queries: table setup, integrity checks, retention, backlog and model staleness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.defaults import RETENTION_DAYS
from postlens.operators import audit, backlog
from postlens.plans import retention
from postlens.plans.setup import copy_tables, create_tables
from postlens.queries.inputs import (
    RUN_TIME,
    read_table,
    read_tables,
    create_scratch_store,
)
from postlens.sources.tables import (
    CLUSTER_CENTROIDS,
    LSA_TERMS,
    POST_TABLES,
    POST_VECTORS,
    POSTS_CLEAN,
)


def create_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load the six post tables, rerun the idempotent creation step, and return the table sizes."""
    store = create_scratch_store(spark)
    create_tables(store)
    copy_tables(store, folder, POST_TABLES)
    create_tables(store)
    return audit.table_sizes({table: store.read(table) for table in POST_TABLES})


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the primary key, foreign key, not-null and vector dimension violations in each post table."""
    return audit.audit_integrity(
        {table: read_table(spark, folder, table) for table in POST_TABLES}
    )


def apply_retention(
    spark: SparkSession,
    folder: str,
    keep_days: int = RETENTION_DAYS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Delete expired posts and all orphaned rows, then report which of the six tables contain each post."""
    store = create_scratch_store(spark, folder)
    retention.retention_job(store, run_time, keep_days)
    flag_columns = (
        "in_posts",
        "is_clean",
        "has_vector",
        "has_cluster",
        "has_sentiment",
        "has_credibility",
    )
    return audit.post_coverage(
        dict(zip(flag_columns, map(store.read, POST_TABLES), strict=True))
    )


def get_pending_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts that still need to be cleaned, embedded, clustered or scored."""
    return backlog.find_pending_work(*read_tables(spark, folder, *POST_TABLES))


def refit_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the text and cluster models need a refit, based on the growth of their input data."""
    clean_posts, vectors, terms, centroids = read_tables(
        spark, folder, POSTS_CLEAN, POST_VECTORS, LSA_TERMS, CLUSTER_CENTROIDS
    )
    lsa_df = backlog.check_refit_needed(
        backlog.filter_embeddable(clean_posts), terms
    ).selectExpr("'lsa' AS model", "*")
    return lsa_df.union(
        backlog.check_refit_needed(vectors, centroids).selectExpr("'kmeans'", "*")
    )
