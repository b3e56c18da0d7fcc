"""Completeness, yield and overlap reports for the configured feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import exprs
from postlens.operators.feeds import parse_id_entries, summarize_pages, source_tag

_FAILED_STATUS_PREDICATE = "IN ('unreadable', 'error')"


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Return each fetch's missing page count and outcome: 'finished', 'cut_short' or 'failed'."""
    fetch_stats = (
        summarize_pages(pages)
        .groupBy("fetch_id")
        .agg(
            *exprs(
                "min(source) AS source",
                "count(*) AS n_pages",
                "max(page_no) AS last_page",
                "sum(n_items) AS n_items",
                f"max_by(status {_FAILED_STATUS_PREDICATE}, page_no) AS ends_failed",
                "max_by(status = 'ok' AND next_cursor <> '', page_no) AS ends_open",
                f"any(status {_FAILED_STATUS_PREDICATE}) AS any_failed",
            )
        )
    )
    fetch_outcomes = fetch_stats.selectExpr(
        "*",
        "last_page - n_pages + 1 AS n_missing",
        "CASE WHEN ends_failed THEN 'failed' WHEN ends_open THEN 'cut_short' ELSE 'finished' END AS ending",
    )
    return fetch_outcomes.selectExpr(
        "fetch_id",
        "source",
        "n_pages",
        "last_page",
        "n_missing",
        "n_items",
        "ending",
        "ending = 'finished' AND n_missing = 0 AND NOT any_failed AS complete",
    )


def feed_yield(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each feed's volume, with counts of new posts and of posts exclusive to that feed."""
    # A struct makes the join key null-safe, so feeds with an unknown source still match.
    feed_key = F.expr("struct(category, source) AS feed")
    pages_by_feed = pages.withColumn("source", source_tag()).groupBy(feed_key)
    page_stats = pages_by_feed.agg(
        *exprs(
            "count(DISTINCT fetch_id) AS n_fetches",
            "count(DISTINCT fetch_id, page_no) AS n_pages",
        )
    )
    # Pre-aggregate to one row per feed and post so viral posts do not skew the join or the window.
    post_counts = (
        parse_id_entries(pages)
        .groupBy("category", "source", "post_id")
        .agg(F.expr("count(pos) AS n"))
    )
    flagged_posts = post_counts.join(
        posts.selectExpr("post_id", "true AS stored"), "post_id", "left"
    ).selectExpr(
        "*",
        "min(struct(source)) OVER (PARTITION BY post_id) AS first_source",
        "max(struct(source)) OVER (PARTITION BY post_id) AS last_source",
    )
    post_stats = flagged_posts.groupBy(feed_key).agg(
        *exprs(
            "sum(n) AS n_items",
            "count(post_id) AS n_posts",
            "count(post_id) FILTER (WHERE stored IS NULL) AS n_new",
            "count(post_id) FILTER (WHERE first_source = last_source) AS n_exclusive",
        )
    )
    return page_stats.join(post_stats, "feed").selectExpr("feed.*", "* EXCEPT (feed)")


def feed_overlap(pages: DataFrame) -> DataFrame:
    """Return the feed sizes, shared post count and Jaccard index for each pair of overlapping feeds.

    Posts are pre-aggregated by the set of feeds they appear in, so feed pairs are generated once per
    distinct set rather than once per post.
    """
    entries = parse_id_entries(pages).filter("post_id IS NOT NULL")
    sources_by_post = entries.groupBy("post_id").agg(
        F.expr("sort_array(collect_set(source)) AS sources")
    )
    source_set_counts = sources_by_post.groupBy("sources").agg(F.expr("count(*) AS n"))
    pair_counts = (
        source_set_counts.selectExpr(
            "n", "sources", "posexplode(sources) AS (at, source_a)"
        )
        .selectExpr(
            "n",
            "source_a",
            "explode(slice(sources, at + 1, size(sources))) AS source_b",
        )
        .groupBy("source_a", "source_b")
        .agg(F.expr("sum(n) AS n_shared"))
    )
    feed_size_expr = "max(if(source_a = source_b, n_shared, NULL))"
    pair_stats = pair_counts.selectExpr(
        "source_a",
        "source_b",
        f"{feed_size_expr} OVER (PARTITION BY source_a) AS n_a",
        f"{feed_size_expr} OVER (PARTITION BY source_b) AS n_b",
        "n_shared",
    )
    return pair_stats.filter("source_a < source_b").selectExpr(
        "*", "n_shared / (n_a + n_b - n_shared) AS jaccard"
    )
