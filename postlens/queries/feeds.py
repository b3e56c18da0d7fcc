"""Queries for the contents of landed feed pages and their ingestion results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import MAX_ITEMS_PER_FETCH
from postlens.operators import feed_reports, feeds, ingest
from postlens.placement import spread
from postlens.plans import ingest as ingest_plan
from postlens.queries.inputs import (
    RUN_TIME,
    read_table,
    read_tables,
    create_scratch_store,
)
from postlens.sources.pages import land_pages, read_pages
from postlens.sources.scratch import ScratchDirectory, temporary_scratch
from postlens.sources.tables import FEED_PAGES, POSTS, QUARANTINE


def ingest_job(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest all landed pages and return the resulting raw posts table."""
    store = create_scratch_store(spark, folder)
    with _landed_pages(spark, folder) as pages:
        ingest_plan.ingest_job(store, pages, run_time)
    return store.read(POSTS)


def parallel_ingest_job(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest all categories concurrently, injecting one failure into the first to exercise the retry path.

    Return the raw posts table with each post's distinct category count and an `is_new` flag.
    """
    store = create_scratch_store(spark, folder)
    feed_pages = read_table(spark, folder, FEED_PAGES)
    existing_posts = store.read(POSTS).selectExpr("post_id", "false AS is_new")
    categories_to_fail = set(feed_pages.agg(F.min("category")).first())

    def ingest_with_injected_failure(
        *args, category: str, **kwargs
    ) -> ingest_plan.IngestRun:
        if category in categories_to_fail:
            categories_to_fail.remove(category)
            raise InterruptedError("Stopped on purpose.")
        return ingest_plan.ingest_job(*args, category=category, **kwargs)

    with _landed_pages(spark, folder) as pages:
        ingest_plan.parallel_ingest_job(
            store, pages, run_time, ingest=ingest_with_injected_failure
        )
    scratch = ScratchDirectory(spark)
    items = feeds.cap_items_per_fetch(
        scratch.materialize(feeds.parse_id_entries(feed_pages)),
        MAX_ITEMS_PER_FETCH,
        scratch,
    )
    category_counts = items.groupBy("post_id").agg(
        F.count_distinct("category").cast("int").alias("n_categories")
    )
    posts = (
        store.read(POSTS)
        .join(category_counts, "post_id", "left")
        .join(existing_posts, "post_id", "left")
    )
    return posts.fillna({"n_categories": 0, "is_new": True})


def ingest_feed_totals(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the logged ingestion counts per feed: items read, inserted, updated, unchanged and rejected."""
    run = ingest_plan.ingest_job(
        create_scratch_store(spark, folder),
        read_table(spark, folder, FEED_PAGES),
        run_time,
    )
    return run.per_feed.drop("run_time")


def scan_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each landed page as usable, empty, failed or unreadable, and quarantine unreadable pages."""
    with _landed_pages(spark, folder) as pages:
        summaries = ScratchDirectory(spark).materialize(feeds.summarize_pages(pages))
    with create_scratch_store(spark).step("scan pages") as step:
        step.append(QUARANTINE, feeds.unreadable_pages(summaries))
    return summaries.selectExpr(
        "fetch_id", "page_no", "source", "n_landed", "status", "n_items", "next_cursor"
    )


def feed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the pages of all feeds into one row per feed item."""
    return _parse_items(read_table(spark, folder, FEED_PAGES))


def author_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts from the feeds of followed authors."""
    return _parse_items(
        feeds.filter_author_pages(read_table(spark, folder, FEED_PAGES))
    )


def timeline_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts from the home timeline."""
    return _parse_items(
        feeds.filter_timeline_pages(read_table(spark, folder, FEED_PAGES))
    )


def search_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts from keyword searches."""
    return _parse_items(
        feeds.filter_search_pages(read_table(spark, folder, FEED_PAGES))
    )


def cap_feed_items(spark: SparkSession, folder: str, cap: int = 5) -> DataFrame:
    """Return the first `cap` items per fetch, as in a trial run, with the number of items dropped."""
    entries = ScratchDirectory(spark).materialize(
        feeds.parse_id_entries(read_table(spark, folder, FEED_PAGES))
    )
    capped_df = feeds.number_items(entries, cap).join(
        feeds.find_fetches_over_cap(entries, cap), "fetch_id", "left"
    )
    return capped_df.selectExpr(
        "fetch_id",
        "item_no",
        "page_no",
        "pos",
        "post_id",
        "source",
        "nvl(n_cut, 0) AS n_cut",
    )


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion counts per page: items read, inserted, updated, unchanged and rejected."""
    entries, timeline = _entries_and_timeline(spark, folder)
    return ingest.page_outcomes(
        timeline, feeds.extract_pages(entries), MAX_ITEMS_PER_FETCH
    )


def post_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every content change applied during ingestion, including those superseded by later edits."""
    _, timeline = _entries_and_timeline(spark, folder, "text_raw")
    return ingest.edit_history(
        ScratchDirectory(spark).materialize(ingest.content_versions(timeline))
    )


def stale_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored posts with stale engagement counts, which ingestion only updates when the content changes."""
    pages, posts = read_tables(spark, folder, FEED_PAGES, POSTS)
    return ingest.counter_gaps(_parse_items(pages), posts)


def feed_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feed's pages, items, new posts and posts exclusive to that feed."""
    return feed_reports.feed_yield(*read_tables(spark, folder, FEED_PAGES, POSTS))


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise post overlap between feeds to identify redundant searches."""
    return feed_reports.feed_overlap(read_table(spark, folder, FEED_PAGES))


def fetch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which fetches have missing pages or ended early; ingestion silently ignores both cases."""
    return feed_reports.fetch_completeness(read_table(spark, folder, FEED_PAGES))


@contextmanager
def _landed_pages(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    with temporary_scratch(spark) as scratch:
        land_pages(spread(read_table(spark, folder, FEED_PAGES)), scratch.path("pages"))
        yield read_pages(spark, scratch.path("pages"))


def _parse_items(pages: DataFrame) -> DataFrame:
    return feeds.extract_items(feeds.parse_feed_entries(pages))


def _entries_and_timeline(
    spark: SparkSession, folder: str, *shown: str
) -> tuple[DataFrame, DataFrame]:
    """Return the feed entries and their post timeline.

    Select only the columns that determine ingestion outcomes, plus the extra columns in `shown`.
    """
    pages, posts = read_tables(spark, folder, FEED_PAGES, POSTS)
    scratch = ScratchDirectory(spark)
    columns = [*ingest.ARRIVAL_ORDER, "n_items", "source", "post_id", "cid", *shown]
    entries = scratch.materialize(feeds.parse_feed_entries(pages).selectExpr(*columns))
    items = feeds.cap_items_per_fetch(entries, MAX_ITEMS_PER_FETCH, scratch)
    return entries, ingest.post_timeline(items, ingest.stored_posts(posts, items))
