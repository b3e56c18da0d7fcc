"""Tests for batch and streaming ingestion. All pages, including malformed ones, are synthetic."""

import json
import random
import threading
from unittest import mock

import pytest

from postlens.operators import ordered
from postlens.operators.feeds import (
    parse_feed_entries,
    extract_items,
    filter_search_pages,
)
from postlens.queries import feeds, feeds_sql
from postlens.sources.pages import land_pages, stream_pages
from postlens.sources.tables import FEED_PAGES, POSTS, POSTS_CLEAN, QUARANTINE
from postlens.streaming import ingest as stream
from postlens.streaming.ingest import (
    ingest_and_clean_stream,
    ingest_stream,
    merge_pages,
)
from tests.helpers import (
    Stop,
    ago,
    assert_same_rows,
    collect_by_post_id,
    patch_write_failure,
    make_df,
    item,
    make_page,
    run_sql,
)
from tests.snapshots import write_snapshot


def test_defaults_apply_to_missing_fields_but_not_explicit_nulls(spark):
    null_fields = {
        "author": {"handle": None, "displayName": None},
        "record": {"text": None},
        "likeCount": None,
    }
    body = {
        "posts": [],
        "feed": [{"post": {"uri": "absent"}}, {"uri": "null", **null_fields}],
    }
    items_df = extract_items(
        parse_feed_entries(make_df(spark, FEED_PAGES, [make_page("f", 0, body)]))
    )
    actual = items_df.select(
        "post_id", "profile_name", "profile_display_name", "text_raw", "like_count"
    ).collect()
    assert set(actual) == {
        ("absent", "unknown", "Unknown", "", 0),
        ("null", None, "Unknown", None, None),
    }


def test_parallel_ingest_matches_serial_when_order_is_deterministic(
    spark, small_snapshot
):
    actual = collect_by_post_id(feeds.parallel_ingest_job(spark, small_snapshot))
    deliveries_sql = f"""SELECT post_id, count(DISTINCT category)::INT AS n_categories, list(cid) AS cids
        FROM ({feeds_sql.FEED_ITEMS}) JOIN feed_pages USING (fetch_id, page_no) GROUP BY post_id"""
    expected_sql = f"""SELECT *, post_id NOT IN (SELECT post_id FROM posts) AS is_new
        FROM ({feeds_sql.INGESTED_POSTS}) LEFT JOIN ({deliveries_sql}) USING (post_id)"""
    for expected in run_sql(expected_sql, small_snapshot).to_pylist():
        row = actual.pop(expected["post_id"])
        cids = expected.pop("cids")
        assert (row["n_categories"], row["is_new"]) == (
            expected.pop("n_categories") or 0,
            expected["is_new"],
        )
        assert (
            row.items() >= expected.items()
            if row["n_categories"] < 2
            else row["cid"] in [expected["cid"], *cids]
        )
    assert not actual


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (feeds.ingest_job, feeds_sql.INGESTED_POSTS),
        (feeds.ingest_counts, feeds_sql.PAGE_OUTCOMES),
        (feeds.post_edit_history, feeds_sql.EDIT_HISTORY),
    ],
    ids=["table", "counts", "history"],
)
def test_skewed_post_ids_merge_correctly_when_sliced(
    spark, tmp_path, monkeypatch, query, sql
):
    monkeypatch.setattr(ordered, "LEAST_ROWS_PER_SLICE", 5)
    choice = random.Random(3).choice
    uris = ["stored", "frozen", "new", "new"]
    cids = [None, "a", "a", "b"]
    page_items = [
        [item(choice(uris), choice(cids), f"{n}.{pos}") for pos in range(20)]
        for n in range(20)
    ]
    pages = [
        make_page(f"f{n % 3}", n, items, fetched_at=ago(hours=n % 2))
        for n, items in enumerate(page_items)
    ]
    posts = [
        {"post_id": "stored", "cid": "b", "text_raw": "old"},
        {"post_id": "frozen", "cid": None},
    ]
    snapshot = write_snapshot(tmp_path, {FEED_PAGES: pages, POSTS: posts})
    assert_same_rows(query(spark, snapshot).toArrow(), run_sql(sql, snapshot))


def test_earlier_oversized_fetch_stays_truncated_without_recomputing_cutoffs(
    spark, store
):
    def merge_batch(*pages):
        with mock.patch.object(
            stream, "fetch_cuts", wraps=stream.fetch_cuts
        ) as fetch_cuts_spy:
            merge_pages(store, make_df(spark, FEED_PAGES, list(pages)), max_items=2)
        return fetch_cuts_spy.call_count

    assert (
        merge_batch(
            make_page("long", 0, [item("a"), item("b"), item("p", "cut", "never read")])
        )
        == 1
    )
    assert merge_batch(make_page("short", 0, [item("p", "cut", "read")])) == 0
    assert collect_by_post_id(store.read(POSTS), "text_raw")["p"] == "read"


def test_ingest_stream_handles_write_failure_and_redelivered_pages(
    spark, store, tmp_path
):
    def ingest_batch(*pages):
        land_pages(make_df(spark, FEED_PAGES, list(pages)), str(tmp_path / "pages"))
        ingest_stream(
            store,
            stream_pages(spark, str(tmp_path / "pages")),
            str(tmp_path / "progress"),
        )

    second_page = make_page("f", 1, [item("p", "a", "second"), item(None)])
    first_page = make_page("f", 0, [item("p", "a", "first")])
    ingest_batch(second_page)
    with pytest.raises(Exception, match="Stop"), patch_write_failure(POSTS):
        ingest_batch(first_page)
    assert collect_by_post_id(store.read(POSTS), "text_raw") == {"p": "second"}
    ingest_batch(second_page)
    assert collect_by_post_id(store.read(POSTS), "text_raw") == {"p": "first"}
    assert (store.read(QUARANTINE).count(), len(store.finished_steps())) == (1, 2)
