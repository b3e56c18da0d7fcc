"""Tests for the store, table schemas and upserts."""

import re
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from postlens.operators.audit import audit_integrity
from postlens.plans import upserts
from postlens.plans.retention import retention_job
from postlens.sources import files
from postlens.sources.publishing import WriteConflictError
from postlens.sources.scratch import get_checkpoint_dir, temporary_scratch
from postlens.sources.store import Store
from postlens.sources.tables import (
    POST_CLUSTERS,
    POST_SENTIMENT,
    POST_TABLES,
    POST_VECTORS,
    POSTS,
    POSTS_CLEAN,
)
from tests.helpers import NOW, collect_by_post_id, make_df, collect_records, make_vector


def make_cluster_rows(**clusters: int) -> list[dict]:
    return [
        {"post_id": post_id, "cluster_id": cluster_id}
        for post_id, cluster_id in clusters.items()
    ]


def read_clusters(store, **options) -> dict:
    return collect_by_post_id(store.read(POST_CLUSTERS, **options), "cluster_id")


def list_store_files(store) -> set[Path]:
    return {
        path
        for path in Path(store.root.removeprefix("file:")).rglob("*")
        if path.is_file()
    }


def test_write_conflict_raises_or_retries(spark, store):
    concurrent_store = Store(spark, store.root)
    reads = []

    def append_with_conflicts(step):
        reads.append(read_clusters(store))
        if len(reads) < 3:
            upserts.upsert_clusters(
                concurrent_store,
                make_df(spark, POST_CLUSTERS, make_cluster_rows(a=len(reads))),
                NOW,
            )
        return step.append(
            POST_CLUSTERS,
            make_df(spark, POST_CLUSTERS, make_cluster_rows(b=len(reads))),
        )

    with pytest.raises(WriteConflictError, match="post_clusters"), store.step(
        "loses"
    ) as step:
        append_with_conflicts(step)
    store.in_turn("starts over", append_with_conflicts)
    assert [*reads, read_clusters(store)] == [{}, {"a": 1}, {"a": 2}, {"a": 2, "b": 3}]


def test_audit_counts_violations_per_rule(spark):
    rows_by_table = {
        POSTS_CLEAN: [{"post_id": "a"}] * 3 + [{"post_id": None}] * 2,
        POST_VECTORS: [
            {"post_id": "a", "embedding": []},
            {"post_id": "A"},
            {"post_id": "A", "embedding": make_vector()},
        ],
        POST_SENTIMENT: [{"post_id": None, "label": "neutral"}, {"post_id": "a"}],
    }
    audit = collect_records(
        audit_integrity(
            {
                table: make_df(spark, table, rows)
                for table, rows in rows_by_table.items()
            }
        )
    )
    assert {
        (row["table_name"], row["rule"]): row["n_violations"]
        for row in audit
        if row["n_violations"]
    } == {
        ("posts_clean", "null_key"): 2,
        ("posts_clean", "repeated_key"): 2,
        ("post_vectors", "repeated_key"): 1,
        ("post_vectors", "orphan"): 2,
        ("post_vectors", "wrong_width"): 1,
        ("post_sentiment", "null_key"): 1,
        ("post_sentiment", "null_value"): 2,
    }


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with temporary_scratch(spark) as scratch:
        scratch_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
