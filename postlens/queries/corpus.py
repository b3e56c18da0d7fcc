"""Corpus-wide reports on topics, authors and post text."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import credibility_reports, explorer, term_reports, topics
from postlens.queries.inputs import RUN_TIME, analyzed_posts, read_table, read_tables
from postlens.sources.tables import (
    LSA_TERMS,
    POST_CLUSTERS,
    POST_CREDIBILITY,
    POST_SENTIMENT,
    POSTS_CLEAN,
    STOP_WORDS,
)


def cluster_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten terms per topic by TF-IDF weight, using the saved vocabulary."""
    return topics.top_words(
        _read_topic_posts(spark, folder), read_table(spark, folder, LSA_TERMS)
    )


def cluster_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the language and sentiment distributions per topic, flagging the dominant labels."""
    sentiment = read_table(spark, folder, POST_SENTIMENT)
    return topics.label_distribution(
        explorer.with_sentiment(_read_topic_posts(spark, folder), sentiment)
    )


def cluster_credibility(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean credibility and percentage of scored posts labelled fake per topic."""
    credibility = read_table(spark, folder, POST_CREDIBILITY)
    return topics.credibility(
        explorer.with_credibility(_read_topic_posts(spark, folder), credibility)
    )


def cluster_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post count and mean engagement and text style metrics per topic."""
    return topics.topic_engagement(_read_topic_posts(spark, folder))


def topic_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post count, share of daily volume, sentiment and credibility per topic and day."""
    return topics.daily_trend(explorer.enrich_posts(analyzed_posts(spark, folder)))


def trending_terms(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the top ten terms per topic by week-over-week growth."""
    stop_words = read_table(spark, folder, STOP_WORDS)
    return term_reports.trending_terms(
        _read_clustered_posts(spark, folder), stop_words, run_time.date()
    )


def source_topic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's topic distribution and its lift over the whole corpus."""
    return topics.source_distribution(_read_clustered_posts(spark, folder))


def approx_topic_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct author counts per topic, by day and overall."""
    return topics.author_reach(_read_clustered_posts(spark, folder))


def approx_engagement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate engagement quantiles per topic, since a few viral posts can skew the means."""
    return topics.engagement_quantiles(_read_clustered_posts(spark, folder))


def author_credibility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's post count, total likes, main topic and number of posts labelled fake."""
    tables = read_tables(spark, folder, POSTS_CLEAN, POST_CLUSTERS, POST_CREDIBILITY)
    return credibility_reports.author_profiles(*tables)


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate texts in the clean posts table, with their distinct author counts."""
    return credibility_reports.find_duplicate_texts(
        *read_tables(spark, folder, POSTS_CLEAN, POST_CREDIBILITY)
    )


def signals_by_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate engagement and text style metrics by credibility and sentiment label, with subtotals."""
    tables = read_tables(spark, folder, POSTS_CLEAN, POST_SENTIMENT, POST_CREDIBILITY)
    return credibility_reports.signals_by_verdict(*tables)


def _read_topic_posts(spark: SparkSession, folder: str) -> DataFrame:
    return explorer.topic_posts(*read_tables(spark, folder, POSTS_CLEAN, POST_CLUSTERS))


def _read_clustered_posts(spark: SparkSession, folder: str) -> DataFrame:
    return explorer.with_cluster(
        *read_tables(spark, folder, POSTS_CLEAN, POST_CLUSTERS)
    )
