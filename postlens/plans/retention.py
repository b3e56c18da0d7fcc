"""Retention job: delete expired posts from all six tables, along with any orphaned rows."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from postlens.defaults import RETENTION_DAYS
from postlens.functions.times import timestamp_literal
from postlens.operators.audit import PARENT_TABLES
from postlens.operators.backlog import filter_pending
from postlens.placement import broadcast_if_small
from postlens.plans.runs import step_name
from postlens.session import run_concurrently
from postlens.sources.store import Step, Store, WriteResult
from postlens.sources.tables import POST_TABLES, POST_VECTORS, POSTS, POSTS_CLEAN, Table


def retention_job(
    store: Store, run_time: datetime, retention_days: int = RETENTION_DAYS
) -> dict[str, int]:
    """Delete posts older than `retention_days` and return the deleted row count for each table.

    Age is based on the raw row's `created_at`, falling back to `fetched_at`; posts with neither are retained.
    All tables are committed in one step, so an interrupted run leaves no orphans. Only tombstones are written;
    the deleted rows remain in older files until compaction supersedes them.
    """
    if retention_days < 0:
        raise ValueError("The days to keep cannot be negative.")
    deleted = store.in_turn(
        step_name("retention", run_time),
        partial(_delete_expired_rows, run_time - timedelta(days=retention_days)),
    )
    return {table.name: deleted[table].count for table in POST_TABLES}


def _delete_expired_rows(oldest_kept: datetime, step: Step) -> dict[Table, WriteResult]:
    # A concurrent job scoring an expired post would leave an orphan, even in a table with no deletes.
    step.exclusive_tables.update(POST_TABLES)
    expired = step.delete(
        POSTS,
        step.read(POSTS).filter(
            F.coalesce("created_at", "fetched_at") < timestamp_literal(oldest_kept)
        ),
    )
    ids = broadcast_if_small(expired.rows.select("post_id"), expired.count)
    deleted = {
        POSTS: expired,
        POSTS_CLEAN: step.delete(
            POSTS_CLEAN, step.read(POSTS_CLEAN).join(ids, "post_id")
        ),
    }
    for parent in (POSTS_CLEAN, POST_VECTORS):
        remaining, children = step.read(parent), [
            child for child in PARENT_TABLES if PARENT_TABLES[child] is parent
        ]
        delete_tasks = [
            partial(step.delete, child, filter_pending(step.read(child), remaining))
            for child in children
        ]
        deleted.update(
            zip(
                children, run_concurrently(step.store.spark, *delete_tasks), strict=True
            )
        )
    return deleted
