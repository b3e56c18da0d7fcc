"""Queries for sentiment and credibility scoring and model training."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from postlens.models.scoring import ASPECTS, CREDIBILITY, SENTIMENT, Aspect
from postlens.operators import backlog
from postlens.placement import spread
from postlens.plans import daily, score, upserts
from postlens.queries.inputs import (
    RUN_TIME,
    read_table,
    table_with_actions,
    create_scratch_store,
)
from postlens.session import run_concurrently
from postlens.sources.scratch import temporary_scratch
from postlens.sources.store import Store
from postlens.sources.tables import POSTS, POSTS_CLEAN

_HOLDOUT_PERIOD = timedelta(days=7)


def sentiment_job(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the sentiment label and its confidence for each unscored clean post."""
    return _score_pending_posts(spark, folder, SENTIMENT, run_time)


def credibility_job(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the credibility label of each unscored clean post and the probability that the post is real."""
    return _score_pending_posts(spark, folder, CREDIBILITY, run_time)


def pretrained_network_scores(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score unscored posts with both pretrained networks, in batches of 32 and 16, truncating to 512 tokens."""
    store = create_scratch_store(spark, folder)
    networks = {aspect.name: score.saved_network(store, aspect) for aspect in ASPECTS}
    daily.run_stages(
        store,
        run_time,
        list(networks),
        settings=daily.RunSettings(classifiers=networks),
    )
    return score.added_scores(store)


def scorer_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean post's text, preprocessed for the sentiment and credibility models."""
    posts = spread(backlog.filter_scorable(read_table(spark, folder, POSTS_CLEAN)))
    return posts.select(
        "post_id",
        *[
            aspect.prepare("text_raw").alias(f"{aspect.name}_input")
            for aspect in ASPECTS
        ],
    )


def upsert_scores(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rescore posts edited since they were cleaned and return both score tables after the upsert."""
    store = create_scratch_store(spark, folder)
    edited_posts = backlog.find_edited_since_cleaning(
        store.read(POSTS), store.read(POSTS_CLEAN)
    )
    with temporary_scratch(spark) as scratch:
        texts = scratch.materialize(edited_posts.select("post_id", "text_raw"))
        rescore_jobs = [
            partial(_rescore_posts, store, texts, aspect, run_time)
            for aspect in ASPECTS
        ]
        score_dfs = run_concurrently(spark, *rescore_jobs)
    return reduce(DataFrame.unionByName, score_dfs)


def train_sentiment_model(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Train a sentiment model on all posts before the latest week and return predictions for that holdout week."""
    return score.train_classifier(
        create_scratch_store(spark, folder), SENTIMENT, run_time - _HOLDOUT_PERIOD
    )


def train_credibility_model(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Train a real/fake classifier on all posts before the latest week and return predictions for that holdout week."""
    return score.train_classifier(
        create_scratch_store(spark, folder), CREDIBILITY, run_time - _HOLDOUT_PERIOD
    )


def _score_pending_posts(
    spark: SparkSession, folder: str, aspect: Aspect, run_time: datetime
) -> DataFrame:
    write_result = score.score_job(
        create_scratch_store(spark, folder), run_time, aspect
    )
    return write_result.rows.selectExpr(
        "post_id", "label", "exact_score AS score", "analyzed_at"
    )


def _rescore_posts(
    store: Store, posts: DataFrame, aspect: Aspect, run_time: datetime
) -> DataFrame:
    upserts.upsert_scores(
        store,
        aspect.score(posts, score.saved_classifier(store, aspect)),
        run_time,
        aspect,
    )
    return table_with_actions(store, aspect.scores, "replaced").selectExpr(
        f"'{aspect.name}' AS kind", "*"
    )
