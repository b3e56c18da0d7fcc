"""Search posts by time, topic, keyword, sentiment and credibility."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.defaults import EXPLORER_DAYS_BACK, EXPLORER_LIMIT
from postlens.functions.columns import exprs
from postlens.functions.times import timestamp_literal
from postlens.placement import broadcast_if_small, filter_top_n_candidates

NEWEST_FIRST = "created_at DESC NULLS FIRST, post_id"

ALL_CLUSTERS = -1
ANY_CREDIBILITY = 1.0
MAX_DAYS_BACK = 30
CREDIBILITY_STEP = 5  # In percent.

ENRICHED_COLUMNS = (
    "post_id",
    "profile_name",
    "text_clean",
    "text_raw",
    "created_at",
    "lang_detected",
    "like_count",
    "repost_count",
    "reply_count",
    "nb_urls",
    "nb_exclamations",
    "ratio_uppercase",
    "cluster_id",
    "sentiment_label",
    "sentiment_score",
    "fakenews_label",
    "credibility_score",
)


class AnalyzedPosts(NamedTuple):
    """The four input tables for the explorer and the reports."""

    clean: DataFrame
    clusters: DataFrame
    sentiment: DataFrame
    credibility: DataFrame


@dataclass(frozen=True)
class PostFilter:
    """Post search criteria. Filters that are None or empty are ignored, and the rest are combined with AND.

    `days_back` overrides `date_start` and `date_end`, which are both interpreted as midnight. `keyword` supports
    the SQL LIKE wildcards `_` and `%`. Filtering on a score excludes posts without that score. The dashboard's
    sentinel values, `ALL_CLUSTERS` and `ANY_CREDIBILITY`, also disable their filters.
    """

    limit: int | None = EXPLORER_LIMIT
    days_back: int | None = EXPLORER_DAYS_BACK
    date_start: date | None = None
    date_end: date | None = None
    cluster_id: int | None = None
    keyword: str | None = None
    sentiments: Sequence[str] = ()
    max_credibility: float | None = None

    def span(self, as_of: datetime) -> tuple[date | None, date | None]:
        """Return the inclusive start and end of the time range. None means unbounded."""
        if self.days_back is not None:
            return as_of - timedelta(days=self.days_back), None
        return self.date_start, self.date_end

    def period(self, as_of: datetime) -> list[Column]:
        """Return the filter conditions on `created_at`."""
        start, end = self.span(as_of)
        conditions = []
        if start is not None:
            conditions.append(F.col("created_at") >= timestamp_literal(start))
        if end is not None:
            conditions.append(F.col("created_at") <= timestamp_literal(end))
        return conditions

    def conditions(self, as_of: datetime) -> list[Column]:
        """Return all active filter conditions for enriched posts."""
        conditions = self.period(as_of)
        if self.cluster_id not in (None, ALL_CLUSTERS):
            conditions.append(F.col("cluster_id") == self.cluster_id)
        if keyword := (self.keyword or "").strip().replace("\\", "\\\\"):
            conditions.append(F.col("text_clean").ilike(f"%{keyword}%"))
        if self.sentiments:
            conditions.append(F.col("sentiment_label").isin(*self.sentiments))
        if self.max_credibility not in (None, ANY_CREDIBILITY):
            conditions.append(
                F.col("credibility_score").cast("double") <= self.max_credibility
            )
        return conditions


def with_cluster(posts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add `cluster_id`, dropping posts that have no cluster."""
    return posts.join(
        clusters.filter("cluster_id IS NOT NULL").selectExpr("post_id", "cluster_id"),
        "post_id",
    )


def topic_posts(clean_posts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the posts covered by topic reports: those with non-null cleaned text and a cluster."""
    return with_cluster(clean_posts.filter("text_clean IS NOT NULL"), clusters)


def select_sentiment_columns(sentiment: DataFrame) -> DataFrame:
    """Select the sentiment columns, aliased to the names used in reports."""
    return sentiment.selectExpr(
        "post_id", "label AS sentiment_label", "score AS sentiment_score"
    )


def select_credibility_columns(credibility: DataFrame) -> DataFrame:
    """Select the credibility columns, aliased to the names used in reports."""
    return credibility.selectExpr(
        "post_id", "label AS fakenews_label", "score AS credibility_score"
    )


def with_sentiment(posts: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Add the sentiment label and score, which are null for unscored posts."""
    return posts.join(select_sentiment_columns(sentiment), "post_id", "left")


def with_credibility(posts: DataFrame, credibility: DataFrame) -> DataFrame:
    """Add the credibility label and score, which are null for unscored posts."""
    return posts.join(select_credibility_columns(credibility), "post_id", "left")


def enrich_posts(tables: AnalyzedPosts) -> DataFrame:
    """Return all topic posts, with sentiment and credibility scores where available."""
    posts = topic_posts(tables.clean, tables.clusters)
    scored_posts = with_credibility(
        with_sentiment(posts, tables.sentiment), tables.credibility
    )
    return scored_posts.selectExpr(*ENRICHED_COLUMNS)


def explore_posts(
    tables: AnalyzedPosts, post_filter: PostFilter, as_of: datetime
) -> DataFrame:
    """Return the latest enriched posts matching `post_filter`, with a `rank` column only if a limit is set.

    The top N posts are selected using only keys and timestamps. Texts and scores are then joined to that
    small key set, which avoids shuffling texts or unfiltered scores.
    """
    if post_filter.limit is None:
        return _apply_filters(enrich_posts(tables), post_filter.conditions(as_of))

    latest_keys = broadcast_if_small(
        _get_latest_keys(tables, post_filter, as_of), post_filter.limit
    )
    posts = _apply_filters(tables.clean, post_filter.period(as_of)).join(
        latest_keys, "post_id"
    )
    for scores in (
        select_sentiment_columns(tables.sentiment),
        select_credibility_columns(tables.credibility),
    ):
        # Joining on every column of `latest_keys` keeps its three subplans identical, so Spark computes it once.
        matched_scores = broadcast_if_small(
            scores.join(latest_keys, "post_id"), post_filter.limit
        )
        posts = posts.join(matched_scores, latest_keys.columns, "left")
    return posts.selectExpr("rank", *ENRICHED_COLUMNS)


def overview(posts: DataFrame) -> DataFrame:
    """Return ranked counts of explorer results in the sections 'total', 'cluster' and 'sentiment'."""
    group_counts = posts.groupBy("cluster_id", "sentiment_label").agg(
        F.expr("count(*) AS n")
    )
    is_first_in_cluster = (
        "row_number() OVER (PARTITION BY cluster_id ORDER BY sentiment_label) = 1"
    )
    unpivoted = group_counts.selectExpr(
        "*", f"bigint({is_first_in_cluster}) AS n_clusters"
    ).selectExpr(
        """stack(4,
            'total', 'posts', n,
            'total', 'clusters', n_clusters,
            'cluster', string(cluster_id), n,
            'sentiment', sentiment_label, n) AS (section, item, n)"""
    )
    counts = (
        unpivoted.filter("item IS NOT NULL")
        .groupBy("section", "item")
        .agg(*exprs("sum(n) AS n"))
    )
    return counts.selectExpr(
        "*", "row_number() OVER (PARTITION BY section ORDER BY n DESC, item) AS rank"
    )


def filter_counts(
    posts: DataFrame, as_of: datetime, max_days_back: int = MAX_DAYS_BACK
) -> DataFrame:
    """Count enriched posts for each combination of day, cluster and credibility filters that has any matches.

    Counts are reported for the facets 'total', 'language' and 'sentiment'. Each post is counted once, under the
    strictest filter values it matches, and only those aggregates are exploded to the less restrictive values.
    """
    micros_per_day = timedelta(days=1) // timedelta(microseconds=1)
    age_micros = F.unix_micros(timestamp_literal(as_of)) - F.unix_micros("created_at")
    score_bucket = f"ceil(double(credibility_score) * {100 // CREDIBILITY_STEP})"
    grouped = posts.filter(
        F.col("created_at") >= timestamp_literal(as_of - timedelta(days=max_days_back))
    ).groupBy(
        F.greatest(
            F.lit(1),
            F.call_function(
                "div", age_micros + (micros_per_day - 1), F.lit(micros_per_day)
            ),
        )
        .cast("int")
        .alias("least_days"),
        F.expr(
            f"int(greatest(0, least(100, {CREDIBILITY_STEP} * {score_bucket})))"
        ).alias("least_pct"),
        "cluster_id",
        "lang_detected",
        "sentiment_label",
    )
    facets = "stack(3, 'total', 'all', 'language', lang_detected, 'sentiment', sentiment_label) AS (facet, label)"
    cluster_settings = f"explode(if(cluster_id < 0, array({ALL_CLUSTERS}L), array({ALL_CLUSTERS}L, cluster_id)))"
    return (
        grouped.count()
        .selectExpr("*", facets)
        .filter("label IS NOT NULL")
        .selectExpr("*", f"{cluster_settings} AS cluster_setting")
        .selectExpr(
            "*", f"explode(sequence(least_days, {max_days_back:d})) AS days_back"
        )
        .groupBy("days_back", "cluster_setting", "least_pct", "facet", "label")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "*",
            f"explode(sequence(least_pct, 100, {CREDIBILITY_STEP})) AS max_credibility_pct",
        )
        .groupBy(
            "days_back", "cluster_setting", "max_credibility_pct", "facet", "label"
        )
        .agg(F.sum("count").alias("n_posts"))
    )


def _get_latest_keys(
    tables: AnalyzedPosts, post_filter: PostFilter, as_of: datetime
) -> DataFrame:
    posts = topic_posts(tables.clean, tables.clusters)
    if post_filter.sentiments:
        posts = with_sentiment(posts, tables.sentiment)
    if post_filter.max_credibility not in (None, ANY_CREDIBILITY):
        posts = with_credibility(posts, tables.credibility)
    keys = _apply_filters(posts, post_filter.conditions(as_of)).selectExpr(
        "post_id", "cluster_id", "created_at"
    )
    minute_bucket = F.expr(f"coalesce(floor(unix_seconds(created_at) / 60), {2**62})")
    latest_keys = filter_top_n_candidates(keys, minute_bucket, post_filter.limit)
    latest_keys = latest_keys.orderBy(
        F.desc_nulls_first("created_at"), "post_id"
    ).limit(post_filter.limit)
    return latest_keys.selectExpr(
        "post_id", "cluster_id", f"row_number() OVER (ORDER BY {NEWEST_FIRST}) AS rank"
    )


def _apply_filters(posts: DataFrame, conditions: list[Column]) -> DataFrame:
    for condition in conditions:
        posts = posts.filter(condition)
    return posts
