"""Tests for multi-job pipeline runs on unbucketed and bucketed stores and through the CLI."""

import pytest

from postlens.cli import main
from postlens.operators.audit import audit_integrity
from postlens.operators.backlog import find_pending_work
from postlens.operators.explorer import enrich_posts
from postlens.plans.reports import read_analyzed_posts
from postlens.queries import cleaning_sql, feeds_sql, scores_sql
from postlens.queries.embeddings_sql import TFIDF_WEIGHTS
from postlens.queries.inputs import read_table
from postlens.sources.tables import (
    FEED_PAGES,
    POST_CLUSTERS,
    POST_CREDIBILITY,
    POST_TABLES,
    POSTS,
    POSTS_CLEAN,
)
from tests.helpers import session_options


def apply_run_in_sql(connection) -> None:
    """Apply the SQL equivalents of the ingest, cleaning and scoring jobs to a DuckDB database."""
    connection.execute(f"CREATE OR REPLACE TABLE posts AS {feeds_sql.INGESTED_POSTS}")
    connection.execute(f"INSERT INTO posts_clean BY NAME {cleaning_sql.ACCEPTED_POSTS}")
    apply_scoring_in_sql(connection)


def apply_scoring_in_sql(connection) -> None:
    connection.execute(f"INSERT INTO post_sentiment BY NAME {scores_sql.NEW_SENTIMENT}")
    connection.execute(
        f"INSERT INTO post_credibility BY NAME {scores_sql.NEW_CREDIBILITY}"
    )


_LABELS = "s.label AS sentiment_label, f.label AS fakenews_label"
_SCORE_JOINS = "LEFT JOIN post_sentiment s USING (post_id) LEFT JOIN post_credibility f USING (post_id)"


def test_cli_rejects_directory_without_store(spark, tmp_path):
    with session_options(spark, {"spark.sql.session.timeZone": "UTC"}), pytest.raises(
        SystemExit, match="no store"
    ):
        main(["explore", str(tmp_path)])
