"""Tests for explorer filters, approximate aggregates, streaming totals and query plans."""

import bisect
from datetime import date

import pytest

from postlens import placement
from postlens.operators.topics import author_reach
from postlens.plans.reports import explore, topic_report
from postlens.plans.upserts import upsert_clean_posts
from postlens.queries import (
    cleaning,
    corpus,
    embeddings,
    embeddings_sql,
    energy,
    energy_sql,
    explorer,
    explorer_sql,
    feeds,
)
from postlens.sources.tables import (
    HOURLY_VOLUME,
    POST_CLUSTERS,
    POST_CREDIBILITY,
    POST_SENTIMENT,
    POSTS,
    POSTS_CLEAN,
)
from postlens.streaming.running import land_rows, stream_table
from postlens.streaming.totals import hourly_volume_stream
from tests.helpers import (
    ago,
    assert_same_rows,
    patch_write_failure,
    make_df,
    collect_records,
    run_sql,
)


@pytest.mark.parametrize("kind", ["large", "awkward"])
def test_approx_author_counts_are_within_tolerance(spark, request, kind):
    snapshot = request.getfixturevalue(f"{kind}_snapshot")
    exact = run_sql(
        """SELECT cluster_id, coalesce(day, 'all') AS period, count(*) AS n_posts, count(DISTINCT profile_id) AS n
        FROM (SELECT *, (created_at AT TIME ZONE 'UTC')::DATE::VARCHAR AS day FROM posts_clean)
            JOIN post_clusters USING (post_id)
        WHERE profile_id IS NOT NULL AND day IS NOT NULL GROUP BY cluster_id, ROLLUP (day)""",
        snapshot,
    ).to_pylist()
    estimates = {
        tuple(row[:3]): row.n_authors
        for row in corpus.approx_topic_authors(spark, snapshot).collect()
    }
    assert estimates == pytest.approx(
        {tuple(row.values())[:3]: row["n"] for row in exact}, rel=0.05, abs=2
    )


def test_approx_author_counts_are_within_tolerance_at_high_cardinality(spark):
    posts_df = spark.range(300_000).selectExpr(
        "0L AS cluster_id",
        "string(id DIV 3) AS profile_id",
        "timestamp_seconds(id % 3 * 86400) AS created_at",
    )
    assert [row.n_authors for row in author_reach(posts_df).collect()] == pytest.approx(
        [100_000] * 4, rel=0.05
    )


@pytest.mark.parametrize("kind", ["large", "awkward"])
def test_approx_quantiles_have_bounded_rank_error(spark, request, kind):
    snapshot = request.getfixturevalue(f"{kind}_snapshot")
    exact = run_sql(
        """SELECT cluster_id, name, list(value ORDER BY value) AS ascending
        FROM (UNPIVOT (FROM posts_clean JOIN post_clusters USING (post_id)) ON like_count, repost_count, reply_count)
        GROUP BY ALL""",
        snapshot,
    ).to_pylist()
    values_by_group = {
        (row["cluster_id"], row["name"]): row["ascending"] for row in exact
    }
    for row in corpus.approx_engagement_quantiles(spark, snapshot).collect():
        values = values_by_group.pop((row.cluster_id, row.metric))
        assert (row.n_values, row.max_value) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert min(
                abs(rank - quantile * len(values)) for rank in ranks
            ) <= 1 + 0.002 * len(values)
    assert not values_by_group


def test_streaming_totals_include_late_rows_and_count_retried_batch_once(
    spark, store, tmp_path
):
    def process_batch(*timestamps):
        land_rows(
            make_df(
                spark, POSTS, [{"created_at": ts, "like_count": 2} for ts in timestamps]
            ),
            str(tmp_path / "in"),
        )
        hourly_volume_stream(
            store,
            stream_table(spark, str(tmp_path / "in"), POSTS),
            str(tmp_path / "progress"),
        )

    process_batch(ago(days=-400), ago(minutes=1), None)
    with pytest.raises(Exception, match="Stop"), patch_write_failure(HOURLY_VOLUME):
        process_batch(ago(minutes=60))
    process_batch(ago(days=400))
    hourly_rows = collect_records(store.read(HOURLY_VOLUME))
    totals = sorted(
        (row["hour_start"], row["n_posts"], row["total_likes"]) for row in hourly_rows
    )
    assert totals == [
        (ago(days=400), 1, 2),
        (ago(hours=1), 2, 4),
        (ago(days=-400), 1, 2),
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (embeddings.tfidf_weights, embeddings_sql.TFIDF_WEIGHTS),
        (explorer.explore_posts, explorer_sql.LAST_WEEK),
        (energy.emissions_detail, energy_sql.RUN_DETAIL),
    ],
    ids=["weights", "explorer", "runs"],
)
def test_results_match_sql_when_lookups_exceed_broadcast_threshold(
    spark, awkward_snapshot, monkeypatch, query, sql
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(placement, "HOT_KEYS", 2)
    assert_same_rows(
        query(spark, awkward_snapshot).toArrow(), run_sql(sql, awkward_snapshot)
    )


@pytest.mark.parametrize("n", [1, 10, 11, 25, 500])
def test_histogram_cutoff_returns_exact_top_n(spark, monkeypatch, n):
    monkeypatch.setattr(placement, "_MAX_GATHERED_ROWS", 0)
    top_df = placement.top_n_by_frequency(
        spark.range(100).selectExpr("id", "id DIV 10 AS uses"), "uses", "id", n
    )
    assert [row.id for row in top_df.collect()] == sorted(
        range(100), key=lambda key: (-(key // 10), key)
    )[:n]


@pytest.mark.parametrize(
    ("query", "costly_step"),
    [
        (feeds.feed_items, "from_json"),
        (feeds.feed_yield, "from_json"),
        (cleaning.dedup_text, "java_method"),
        (cleaning.quality_gate_counts, "java_method"),
        (embeddings.term_counts, "regexp_extract_all"),
        (embeddings.vocabulary_drift, "regexp_extract_all"),
        (corpus.cluster_top_words, "regexp_extract_all"),
        (embeddings.embed_pending_posts, "regexp_extract_all"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_expensive_expression_appears_once_in_query_plan(
    spark, small_snapshot, capsys, query, costly_step
):
    query(spark, small_snapshot).explain("formatted")
    assert capsys.readouterr().out.count(f"{costly_step}(") == 1


def test_filtering_embeddings_does_not_reevaluate_udf(spark, small_snapshot, capsys):
    embeddings.embed_pending_posts(spark, small_snapshot).filter(
        "embedding IS NOT NULL"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_explorer_uses_predicate_pushdown_and_ranks_once(spark, small_snapshot, capsys):
    result_df = explorer.explore_posts(spark, small_snapshot)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("TakeOrderedAndProject"),
        final_plan.count("ReusedExchange"),
    ) == (1, 2)
    assert "GreaterThanOrEqual(created_at" in final_plan
