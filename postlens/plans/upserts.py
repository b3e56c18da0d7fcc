"""Upsert batches from any source into the post tables, for corrections and repairs.

Each function returns the merged batch rows with a `change` column. An empty batch is a no-op. A batch that
violates a table constraint or contains duplicate post ids fails and leaves the table unchanged.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from postlens.functions.times import timestamp_literal
from postlens.models.scoring import Aspect
from postlens.operators.merge import compute_upsert_changes
from postlens.sources.store import Store, WriteResult
from postlens.sources.tables import (
    COUNTERS,
    POST_CLUSTERS,
    POST_VECTORS,
    POSTS_CLEAN,
    Table,
)

_CLEAN_UPDATABLE_COLUMNS = ("text_clean", "lang_detected", "cleaned_at", *COUNTERS)


def upsert_clean_posts(
    store: Store, batch: DataFrame, run_time: datetime
) -> WriteResult:
    """Insert new posts; for existing posts, update only clean text, language, `cleaned_at` and counters."""
    return _upsert(
        store,
        POSTS_CLEAN,
        batch.withColumn("cleaned_at", timestamp_literal(run_time)),
        _CLEAN_UPDATABLE_COLUMNS,
    )


def upsert_vectors(store: Store, batch: DataFrame) -> WriteResult:
    """Upsert embeddings. Null embeddings are dropped, so they never overwrite existing values."""
    return _upsert(store, POST_VECTORS, batch.filter("embedding IS NOT NULL"))


def upsert_clusters(store: Store, batch: DataFrame, run_time: datetime) -> WriteResult:
    """Upsert cluster assignments."""
    return _upsert(
        store,
        POST_CLUSTERS,
        batch.withColumn("assigned_at", timestamp_literal(run_time)),
    )


def upsert_scores(
    store: Store, batch: DataFrame, run_time: datetime, aspect: Aspect
) -> WriteResult:
    """Upsert the labels and scores for one aspect."""
    return _upsert(
        store,
        aspect.scores,
        batch.withColumn("analyzed_at", timestamp_literal(run_time)),
    )


def _upsert(
    store: Store,
    table: Table,
    batch: DataFrame,
    update_cols: Collection[str] | None = None,
) -> WriteResult:
    with store.step(f"upsert {table.name}") as step:
        result = step.merge(
            table,
            compute_upsert_changes(
                store.read(table), table.conform(batch), update_cols
            ),
        )
        if result.rows.select("post_id").distinct().count() != result.count:
            raise ValueError(f"The batch for {table.name} has a post more than once.")
    return result
