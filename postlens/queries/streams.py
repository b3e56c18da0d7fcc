"""Queries that replay stored tables through the streaming jobs.

Each table is written in full to a landing directory, in several batches. The stream runs and stops after
each batch, so every later run resumes solely from the progress checkpointed by earlier runs.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.times import utc_day
from postlens.models.kmeans import Centroids
from postlens.models.lsa import TextModel
from postlens.operators.feeds import PAGE_KEY
from postlens.placement import spread
from postlens.plans.score import added_scores
from postlens.queries.inputs import (
    RUN_TIME,
    read_table,
    read_tables,
    create_scratch_store,
)
from postlens.sources.pages import land_pages, stream_pages
from postlens.sources.run_log import land_run_log, stream_run_log
from postlens.sources.scratch import ScratchDirectory, temporary_scratch
from postlens.sources.tables import (
    CLUSTER_CENTROIDS,
    DAILY_ENERGY,
    EMISSION_RUNS,
    FEED_PAGES,
    HOURLY_VOLUME,
    LSA_TERMS,
    POST_CREDIBILITY,
    POST_SENTIMENT,
    POSTS,
    POSTS_CLEAN,
)
from postlens.streaming import enrich, ingest, totals
from postlens.streaming.running import land_rows, stream_table


def stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed pages out of order and return the raw posts table, which matches the batch ingest output."""
    store = create_scratch_store(spark, folder)
    pages_df = read_table(spark, folder, FEED_PAGES)
    for landing_dir, checkpoint_dir in _simulate_arrivals(
        spark, _split_into_batches(pages_df, *PAGE_KEY, n=3), land_pages
    ):
        ingest.ingest_stream(store, stream_pages(spark, landing_dir), checkpoint_dir)
    return store.read(POSTS)


def stream_ingest_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows appended to the clean table by backfilling earlier days, then processing the latest day."""
    store = create_scratch_store(spark, folder)
    pages_df = read_table(spark, folder, FEED_PAGES)
    fetch_day = utc_day("fetched_at")
    latest_day = pages_df.agg(F.max(fetch_day)).first()[0]
    batches = [
        pages_df.filter(fetch_day < latest_day),
        pages_df.filter(fetch_day == latest_day),
    ]
    for landing_dir, checkpoint_dir in _simulate_arrivals(spark, batches, land_pages):
        ingest.ingest_and_clean_stream(
            store, stream_pages(spark, landing_dir), checkpoint_dir
        )
    appended_df = store.appended(POSTS_CLEAN).withColumn(
        "batch_day", utc_day("cleaned_at")
    )
    return appended_df.selectExpr(
        "post_id", "cid", "source", "text_clean", "lang_detected", "batch_day"
    )


def stream_score_job(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stream the clean posts and return the newly added sentiment and credibility scores."""
    store = create_scratch_store(spark, folder)
    clean_posts_df = read_table(spark, folder, POSTS_CLEAN)
    for landing_dir, checkpoint_dir in _simulate_arrivals(
        spark, _split_into_batches(clean_posts_df, "post_id"), land_rows
    ):
        enrich.score_stream(
            store,
            stream_table(spark, landing_dir, POSTS_CLEAN),
            checkpoint_dir,
            clock=lambda: run_time,
        )
    return added_scores(store)


def stream_topic_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic assigned to each incoming raw post by the saved models."""
    posts_df, terms_df, centroids_df = read_tables(
        spark, folder, POSTS, LSA_TERMS, CLUSTER_CENTROIDS
    )
    text_model = TextModel.from_table(terms_df)
    centroids = Centroids.from_table(centroids_df)
    output_dir = ScratchDirectory(spark).path("assigned")
    for landing_dir, checkpoint_dir in _simulate_arrivals(
        spark, _split_into_batches(spread(posts_df), "post_id"), land_rows
    ):
        enrich.topic_stream(
            stream_table(spark, landing_dir, POSTS),
            text_model,
            centroids,
            checkpoint_dir,
            output_dir,
        )
    return spark.read.schema(enrich.TOPIC_ASSIGNMENTS_SCHEMA).parquet(output_dir)


def stream_suspect_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return posts flagged as both negative and fake, regardless of which score arrives first."""
    tables = (POST_SENTIMENT, POST_CREDIBILITY)

    def land_score_batches(deliveries: tuple[DataFrame, ...], landing_dir: str) -> None:
        for table, batch_df in zip(tables, deliveries, strict=True):
            land_rows(batch_df, f"{landing_dir}/{table.name}")

    clean_posts_df = read_table(spark, folder, POSTS_CLEAN)
    output_dir = ScratchDirectory(spark).path("flagged")
    batches_per_table = [
        _split_into_batches(scores_df, "post_id", "label")
        for scores_df in read_tables(spark, folder, *tables)
    ]
    for landing_dir, checkpoint_dir in _simulate_arrivals(
        spark, zip(*batches_per_table, strict=True), land_score_batches
    ):
        sentiment_df, credibility_df = (
            stream_table(spark, f"{landing_dir}/{table.name}", table)
            for table in tables
        )
        enrich.suspect_stream(
            sentiment_df, credibility_df, clean_posts_df, checkpoint_dir, output_dir
        )
    return spark.read.schema(enrich.SUSPECT_POSTS_SCHEMA).parquet(output_dir)


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate post counts and engagement by feed and hour, including posts of any lateness."""
    store = create_scratch_store(spark)
    posts_df = read_table(spark, folder, POSTS)
    for landing_dir, checkpoint_dir in _simulate_arrivals(
        spark, _split_into_batches(posts_df, "post_id"), land_rows
    ):
        totals.hourly_volume_stream(
            store, stream_table(spark, landing_dir, POSTS), checkpoint_dir
        )
    return store.read(HOURLY_VOLUME)


def stream_energy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate energy and CO2 by job and day as CSV log files arrive."""
    store = create_scratch_store(spark)
    runs_df = read_table(spark, folder, EMISSION_RUNS)
    for landing_dir, checkpoint_dir in _simulate_arrivals(
        spark, _split_into_batches(runs_df, "run_id"), land_run_log
    ):
        totals.daily_energy_stream(
            store, stream_run_log(spark, landing_dir), checkpoint_dir
        )
    return store.read(DAILY_ENERGY)


def _simulate_arrivals[Delivery](
    spark: SparkSession,
    deliveries: Iterable[Delivery],
    land: Callable[[Delivery, str], None],
) -> Iterator[tuple[str, str]]:
    """Write one batch at a time, yielding the landing and checkpoint directories after each write."""
    with temporary_scratch(spark) as scratch:
        for batch in deliveries:
            land(batch, scratch.path("landing"))
            yield scratch.path("landing"), scratch.path("checkpoint")


def _split_into_batches(df: DataFrame, *columns: str, n: int = 2) -> list[DataFrame]:
    """Split all rows into `n` roughly equal batches by hashing `columns`, ignoring time order."""
    bucket = F.expr(
        f"width_bucket(hash({', '.join(columns)}), -power(2, 31), power(2, 31), {n:d})"
    )
    return [df.filter(bucket == bucket_id) for bucket_id in range(1, n + 1)]
