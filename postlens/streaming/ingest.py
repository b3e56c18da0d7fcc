"""Streaming ingestion of feed pages. There is no watermark, so late pages are never dropped."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import MAX_ITEMS_PER_FETCH
from postlens.functions.times import to_utc, utc_day
from postlens.models.language import LanguageDetector
from postlens.operators.feeds import (
    PAGE_KEY,
    parse_feed_entries,
    fetch_cuts,
    extract_items,
    extract_pages,
    quarantined_entries,
)
from postlens.operators.ingest import final_posts, post_timeline
from postlens.placement import broadcast_if_small
from postlens.plans.clean import (
    DEFAULT_RULES,
    CleaningRules,
    language_detector,
    write_clean,
)
from postlens.plans.ingest import write_ingest
from postlens.session import run_concurrently
from postlens.sources.scratch import ScratchDirectory, temporary_scratch
from postlens.sources.store import Step, Store
from postlens.sources.tables import (
    FETCH_CUTS,
    INGESTED_PAGES,
    POSTS,
    QUARANTINE,
    STREAMED_ITEMS,
    STREAMED_PAGES,
)
from postlens.streaming.running import run_foreach_batch

_STREAM_STEP = "stream pages"
# Items are sorted by this hash on write, so a replay can skip row groups that contain no affected posts.
_SHARD = "int(pmod(xxhash64(post_id), 1024))"
_IS_BEFORE_CUTOFF = "(page_no < cut_page_no OR page_no = cut_page_no AND pos < cut_pos)"


def ingest_stream(
    store: Store,
    pages: DataFrame,
    checkpoint: str,
    max_items: int = MAX_ITEMS_PER_FETCH,
) -> None:
    """Incrementally update the posts table to match a single batch ingest of all pages received so far.

    A late page is applied at its original position in the arrival order. To support this, items are persisted and
    each micro-batch replays the affected posts from their state before the stream started. If another job modifies
    the posts table, that version becomes the new baseline and earlier items are no longer read.
    """
    run_foreach_batch(
        pages, checkpoint, partial(merge_pages, store, max_items=max_items)
    )


def ingest_and_clean_stream(
    store: Store,
    pages: DataFrame,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    max_items: int = MAX_ITEMS_PER_FETCH,
) -> None:
    """Backfill daily runs: for each UTC day with new pages, oldest first, ingest the pages and clean the backlog.

    `cleaned_at` is set to the start of that day. Previously ingested pages are skipped and already stored
    texts are rejected, so reprocessing a batch is idempotent.
    """
    rules = replace(rules, refuse_stored_texts=True)
    detector = language_detector(store, rules.candidate_languages)

    def process_batch(batch: DataFrame) -> None:
        with temporary_scratch(store.spark) as scratch:
            new_pages = _filter_new_pages(batch, store.read(INGESTED_PAGES))
            dated_pages = scratch.materialize(
                new_pages.withColumn("day", utc_day("fetched_at"))
            )
            for day in sorted(
                row.day for row in dated_pages.select("day").distinct().collect()
            ):
                _ingest_and_clean_day(
                    store,
                    dated_pages.filter(F.col("day") == day).drop("day"),
                    day,
                    detector,
                    rules,
                    max_items,
                )

    run_foreach_batch(pages, checkpoint, process_batch)


def merge_pages(
    store: Store, pages: DataFrame, max_items: int = MAX_ITEMS_PER_FETCH
) -> None:
    """Process one micro-batch of `ingest_stream`, skipping pages that were already processed."""
    with temporary_scratch(store.spark) as scratch:
        entries = scratch.materialize(
            parse_feed_entries(_filter_new_pages(pages, store.read(STREAMED_PAGES)))
        )
        if not entries.isEmpty():
            store.in_turn(
                _STREAM_STEP, partial(_merge_entries, entries, max_items, scratch)
            )


def _merge_entries(
    entries: DataFrame, cap: int, scratch: ScratchDirectory, step: Step
) -> None:
    new_items = (
        extract_items(entries)
        .filter("post_id IS NOT NULL")
        .withColumn("shard", F.expr(_SHARD))
    )
    new_pages = extract_pages(entries).drop("source")
    run_concurrently(
        step.store.spark,
        lambda: step.merge(
            POSTS, _replay_affected_posts(new_items, new_pages, cap, scratch, step)
        ),
        lambda: step.append(
            STREAMED_ITEMS, new_items.orderBy("shard", "post_id", *PAGE_KEY)
        ),
        lambda: step.append(STREAMED_PAGES, new_pages),
        lambda: step.append(QUARANTINE, quarantined_entries(entries)),
    )


def _replay_affected_posts(
    new_items: DataFrame,
    new_pages: DataFrame,
    cap: int,
    scratch: ScratchDirectory,
    step: Step,
) -> DataFrame:
    """Return the recomputed row and `change` type for each post whose history is affected by the new pages."""
    store = step.store
    baseline_step = max(
        (
            number
            for number, name in store.changing_steps(POSTS).items()
            if name != _STREAM_STEP
        ),
        default=0,
    )
    prior_items = store.appended(STREAMED_ITEMS, after=baseline_step)
    affected_ids = new_items.select("post_id")
    if (cutoffs := _update_fetch_cutoffs(new_pages, cap, scratch, step)) is not None:
        # A late page can push items from later pages over the per-fetch cap, so their changes must be reverted.
        excess_items = (
            _filter_before_cutoff(prior_items, store.read(FETCH_CUTS))
            .join(cutoffs, "fetch_id")
            .filter(f"NOT {_IS_BEFORE_CUTOFF}")
        )
        affected_ids = affected_ids.union(excess_items.select("post_id"))

    post_ids = scratch.materialize(affected_ids.distinct())
    n_ids, shards = post_ids.agg(F.count("*"), F.collect_set(F.expr(_SHARD))).first()
    lookup = broadcast_if_small(post_ids, n_ids)
    affected_items = prior_items.filter(
        f"shard IN ({', '.join(map(str, [-1, *shards]))})"
    ).join(lookup, "post_id", "left_semi")
    history = scratch.materialize(
        _filter_before_cutoff(
            affected_items.unionByName(new_items), step.read(FETCH_CUTS)
        ).drop("shard")
    )
    timeline = post_timeline(
        history,
        store.read(POSTS, before=baseline_step + 1).join(
            lookup, "post_id", "left_semi"
        ),
    )
    replayed = final_posts(timeline).selectExpr("* EXCEPT (change)", "true AS remains")
    return post_ids.join(replayed, "post_id", "left").selectExpr(
        "* EXCEPT (remains)", "if(remains, 'update', 'delete') AS change"
    )


def _update_fetch_cutoffs(
    new_pages: DataFrame, cap: int, scratch: ScratchDirectory, step: Step
) -> DataFrame | None:
    """Upsert and return cutoffs only for fetches with new pages. Return None if none of them exceeds `cap`."""
    fetch_ids = broadcast_if_small(new_pages.select("fetch_id").distinct())
    pages = scratch.materialize(
        step.store.read(STREAMED_PAGES)
        .join(fetch_ids, "fetch_id", "left_semi")
        .union(new_pages)
    )
    over_cap = (
        pages.groupBy("fetch_id")
        .agg(F.sum("n_items").alias("n_items"))
        .filter(F.col("n_items") > cap)
    )
    if over_cap.isEmpty():
        return None
    return step.upsert(
        FETCH_CUTS, fetch_cuts(pages.join(over_cap, "fetch_id", "left_semi"), cap)
    ).rows.drop("change")


def _filter_before_cutoff(items: DataFrame, cutoffs: DataFrame) -> DataFrame:
    joined = items.join(broadcast_if_small(cutoffs), "fetch_id", "left")
    return joined.filter(f"cut_pos IS NULL OR {_IS_BEFORE_CUTOFF}").drop(
        "cut_page_no", "cut_pos"
    )


def _ingest_and_clean_day(
    store: Store,
    pages: DataFrame,
    day: date,
    detector: LanguageDetector,
    rules: CleaningRules,
    max_items: int,
) -> None:
    with store.step(f"ingest and clean {day}") as step:
        run_concurrently(
            store.spark,
            lambda: write_ingest(step, pages, to_utc(day), max_items),
            lambda: step.append(INGESTED_PAGES, pages.select(*PAGE_KEY)),
        )
        write_clean(step, detector, to_utc(day), rules)


def _filter_new_pages(pages: DataFrame, processed_pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates(PAGE_KEY).join(
        processed_pages.select(*PAGE_KEY), PAGE_KEY, "left_anti"
    )
