"""Common explorer searches and summaries of the default result set."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import explorer, topics
from postlens.operators.explorer import PostFilter
from postlens.plans import reports
from postlens.queries.inputs import RUN_TIME, analyzed_posts
from postlens.sources.store import open_tables


def enriched_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Join clustered clean posts with sentiment and credibility to build the base dataset for all reports."""
    return explorer.enrich_posts(analyzed_posts(spark, folder))


def explore_posts(
    spark: SparkSession,
    folder: str,
    wanted: PostFilter | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the latest posts matching the `wanted` filter (by default, up to 10,000 from the last seven days)."""
    return reports.explore(open_tables(spark, folder), wanted or PostFilter(), run_time)


def explore_date_range(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the posts of one topic within a fixed date range."""
    post_filter = PostFilter(
        days_back=None,
        date_start=date(2024, 1, 10),
        date_end=date(2024, 1, 20),
        cluster_id=0,
    )
    return explore_posts(spark, folder, post_filter, run_time)


def explore_keyword(
    spark: SparkSession,
    folder: str,
    keyword: str = " ST_RM ",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Search posts from the last 30 days by keyword. Matching is case-insensitive and supports wildcards."""
    return explore_posts(
        spark, folder, PostFilter(days_back=30, keyword=keyword), run_time
    )


def explore_suspect_posts(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the latest 500 low-credibility posts with negative or neutral sentiment."""
    post_filter = PostFilter(
        limit=500,
        days_back=None,
        sentiments=("negative", "neutral"),
        max_credibility=0.3,
    )
    return explore_posts(spark, folder, post_filter, run_time)


def explorer_overview(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return totals and post counts by topic and by sentiment for the default explorer result."""
    return explorer.overview(explore_posts(spark, folder, run_time=run_time))


def explorer_filter_counts(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the posts matching each dashboard filter combination, in total, by language and by sentiment."""
    return explorer.filter_counts(enriched_posts(spark, folder), run_time)


def cluster_examples(
    spark: SparkSession, folder: str, n: int = 3, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the latest `n` posts per topic in the default explorer result, with their display badges."""
    return topics.examples_with_badges(
        explore_posts(spark, folder, run_time=run_time), n
    )


def cluster_report(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Summarize each topic in the default explorer result.

    Includes top words, example posts, languages, sentiment, credibility and engagement.
    """
    return reports.topic_report(
        open_tables(spark, folder), PostFilter(), run_time
    ).selectExpr(
        "cluster_id",
        "n_posts",
        "top_words",
        "top_scores",
        "examples.post_id AS example_ids",
        "coalesce(languages['en'], 0) AS n_en",
        "coalesce(languages['fr'], 0) AS n_fr",
        "n_negative",
        "n_neutral",
        "n_positive",
        "dominant_sentiment",
        "n_scored",
        "pct_fake",
        "avg_credibility",
        *topics.MEAN_METRICS,
    )
