"""Streaming aggregates that are updated as rows arrive.

There is no watermark: event times come from authors' clocks, so one future-dated post would make every
other post late. The state holds one small row per group, regardless of the group's size.
"""

from pyspark.sql import DataFrame

from postlens.functions.columns import exprs
from postlens.functions.times import truncate_to_utc_hour
from postlens.operators.energy import daily_totals, parse_runs
from postlens.sources.store import Store
from postlens.sources.tables import DAILY_ENERGY, HOURLY_VOLUME, Table
from postlens.streaming.running import run_foreach_batch


def aggregate_hourly_volume(posts: DataFrame) -> DataFrame:
    """Aggregate post, like and repost counts by source and UTC creation hour. `posts` may be a stream."""
    grouped = posts.filter("created_at IS NOT NULL").groupBy(
        "source", truncate_to_utc_hour("created_at").alias("hour_start")
    )
    return grouped.agg(
        *exprs(
            "count(*) AS n_posts",
            "coalesce(sum(like_count), 0) AS total_likes",
            "coalesce(sum(repost_count), 0) AS total_reposts",
        )
    )


def hourly_volume_stream(store: Store, posts: DataFrame, checkpoint: str) -> None:
    """Update the store's `hourly_volume` table from a stream of raw posts."""
    _upsert_aggregates(store, HOURLY_VOLUME, aggregate_hourly_volume(posts), checkpoint)


def daily_energy_stream(store: Store, log_lines: DataFrame, checkpoint: str) -> None:
    """Update the store's `daily_energy` table from a stream of run log lines."""
    _upsert_aggregates(
        store, DAILY_ENERGY, daily_totals(parse_runs(log_lines)), checkpoint
    )


def _upsert_aggregates(
    store: Store, table: Table, aggregates: DataFrame, checkpoint: str
) -> None:
    """Upsert the groups updated by each micro-batch. Rows hold cumulative totals, so retries are idempotent."""

    def upsert_batch(batch: DataFrame) -> None:
        with store.step(f"stream {table.name}") as step:
            step.upsert(table, batch)

    run_foreach_batch(aggregates, checkpoint, upsert_batch, output_mode="update")
