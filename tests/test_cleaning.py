"""Tests for the cleaning job and the language detector. All texts are synthetic."""

from collections import defaultdict

import pyarrow as pa
import pytest
from postlens.queries import cleaning, cleaning_sql, feeds_sql, streams
from postlens.queries.inputs import read_table
from postlens.sources.tables import DOCUMENTS, POSTS, POSTS_CLEAN
from tests.helpers import (
    assert_same_rows,
    collect_by_post_id,
    make_df,
    open_snapshot,
    collect_records,
    run_sql,
)

ENGLISH = "the storm is over and that is the end of it"
FRENCH = "la tempête est finie et les gens sont dans la rue"
GERMAN = "der sturm ist vorbei und die leute sind draußen"

MARKERS = {
    "en": "the and of to is that with".split(),
    "fr": "le la les de des et est".split(),
}


def make_posts(**texts):
    return [{"post_id": post_id, "text_raw": text} for post_id, text in texts.items()]


def examples(spark, **texts):
    return make_df(
        spark,
        DOCUMENTS,
        [{"lang": language, "text": text} for language, text in texts.items()],
    )


@pytest.mark.parametrize("kind", ["medium", "awkward", "empty"])
def test_clean_job_adds_exactly_the_accepted_posts(spark, request, kind):
    snapshot = request.getfixturevalue(f"{kind}_snapshot")
    added_posts = cleaning.clean_job(spark, snapshot).toArrow()
    assert set(added_posts["lang_detected"].to_pylist()) <= {"en", "fr"}
    assert_same_rows(
        added_posts.drop_columns("lang_detected"),
        run_sql(cleaning_sql.ACCEPTED_POSTS, snapshot),
    )


@pytest.mark.parametrize("kind", ["small", "awkward", "empty"])
def test_streaming_job_matches_daily_batch_ingest_and_clean(spark, request, kind):
    snapshot = request.getfixturevalue(f"{kind}_snapshot")
    with open_snapshot(snapshot) as conn:
        conn.execute("ALTER TABLE posts_clean ADD batch_day DATE")
        conn.sql(
            "SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS day FROM feed_pages"
        ).create("landed")
        for (day,) in conn.sql(
            "SELECT DISTINCT day FROM landed ORDER BY day"
        ).fetchall():
            conn.execute(
                f"CREATE OR REPLACE TABLE feed_pages AS FROM landed WHERE day = '{day}'"
            )
            conn.execute(f"CREATE OR REPLACE TABLE posts AS {feeds_sql.INGESTED_POSTS}")
            conn.execute(
                f"""INSERT INTO posts_clean BY NAME SELECT *, DATE '{day}' AS batch_day
                FROM ({cleaning_sql.ACCEPTED_POSTS}) ANTI JOIN posts_clean USING (text_clean)"""
            )
        added_posts_sql = "SELECT post_id, cid, source, text_clean, batch_day FROM posts_clean WHERE batch_day IS NOT NULL"
        expected = conn.sql(added_posts_sql).to_arrow_table()
    assert_same_rows(
        streams.stream_ingest_clean_job(spark, snapshot)
        .drop("lang_detected")
        .toArrow(),
        expected,
    )


@pytest.mark.parametrize("kind", ["small", "medium", "large"])
def test_detected_language_agrees_with_marker_words(spark, request, kind):
    snapshot = request.getfixturevalue(f"{kind}_snapshot")
    texts = collect_by_post_id(cleaning.clean_text(spark, snapshot), "text_clean")
    agreements, labels_by_text = [], defaultdict(set)
    for post_id, row in collect_by_post_id(
        cleaning.detect_language(spark, snapshot)
    ).items():
        text = texts.pop(post_id)
        assert (
            row["detected"]
            == (row["lang_detected"] in MARKERS)
            == any("a" <= char <= "z" for char in text)
        )
        labels_by_text[text].add(row["lang_detected"])
        en_margin = sum(
            (word in MARKERS["en"]) - (word in MARKERS["fr"])
            for word in text.split(" ")
        )
        if abs(en_margin) >= 2:
            agreements.append(row["lang_detected"] == ("en" if en_margin > 0 else "fr"))
    assert not texts
    assert all(len(labels) == 1 for labels in labels_by_text.values())
    assert sum(agreements) >= 0.95 * len(agreements) > 0


@pytest.mark.parametrize("kind", ["small", "medium"])
def test_predicts_language_of_held_out_documents(spark, request, kind):
    rows = collect_records(
        cleaning.language_cross_validation(
            spark, request.getfixturevalue(f"{kind}_snapshot")
        )
    )
    assert sum(row["predicted"] == row["lang"] for row in rows) >= 0.9 * len(rows) > 0
    assert all(row["allowed"] == (row["predicted"] in MARKERS) for row in rows)
