"""Queries that profile, clean and report on the backlog of raw posts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import LANGUAGES
from postlens.models.language import cross_validate
from postlens.operators import backlog, cleaning
from postlens.placement import spread
from postlens.plans import clean, upserts
from postlens.queries.inputs import (
    RUN_TIME,
    read_table,
    read_tables,
    table_with_actions,
    create_scratch_store,
)
from postlens.sources.tables import DOCUMENTS, POSTS, POSTS_CLEAN


def clean_job(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the rows that a cleaning run adds to the clean table."""
    return clean.clean_job(create_scratch_store(spark, folder), run_time).rows


def text_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute URL, punctuation, length, word and uppercase features from each pending post's raw text."""
    return cleaning.with_signals(
        spread(_read_pending_posts(spark, folder).select("post_id", "text_raw"))
    ).drop("text_raw")


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized text of each pending post."""
    return cleaning.with_clean_text(_read_pending_posts(spark, folder)).select(
        "post_id", "text_clean"
    )


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pending posts as French or English, using a persisted detector trained on the clean posts."""
    detector = clean.language_detector(create_scratch_store(spark, folder))
    labelled = clean_text(spark, folder).withColumn(
        "lang_detected", detector.detect("text_clean")
    )
    return labelled.selectExpr(
        "post_id", "lang_detected IS NOT NULL AS detected", "lang_detected"
    )


def language_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation of the detector on multilingual documents, flagging allowed predictions."""
    predictions = cross_validate(read_table(spark, folder, DOCUMENTS))
    return predictions.select(
        "doc_id",
        "lang",
        "predicted",
        F.col("predicted").isin(*LANGUAGES).alias("allowed"),
    )


def dedup_text(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate pending posts by clean text and flag texts that already exist in the clean table."""
    return cleaning.copy_groups(
        _read_pending_posts(spark, folder), read_table(spark, folder, POSTS_CLEAN)
    )


def quality_gate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending posts per source by outcome: accepted, too short, no language or duplicate."""
    return cleaning.gate_counts(_read_pending_posts(spark, folder))


def upsert_clean_posts(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the clean table after upserting new and edited posts with only text normalization applied."""
    store = create_scratch_store(spark, folder)
    changed_posts = backlog.find_edited_since_cleaning(
        store.read(POSTS), store.read(POSTS_CLEAN), include_new=True
    )
    upserts.upsert_clean_posts(store, cleaning.with_clean_text(changed_posts), run_time)
    return table_with_actions(store, POSTS_CLEAN, "updated")


def _read_pending_posts(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.filter_pending(*read_tables(spark, folder, POSTS, POSTS_CLEAN))
