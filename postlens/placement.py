"""Helpers for repartitioning, size-aware broadcasting and skew joins."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources import files

MAX_BROADCAST_ROWS = 500_000
HOT_KEYS = 1024

_MAX_GATHERED_ROWS = 5_000_000
_FEW_FILES_THRESHOLD = 4
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_BYTES_PER_SCAN_TASK = 4 * 1024 * 1024


def target_parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster. Core count alone is too low while executors register."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition Parquet input with low scan parallelism ahead of expensive per-row work.

    Applies to small files and files with few row groups. Other inputs pass through without a shuffle.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes, n_row_groups = max(
        files.get_parquet_stats(df, _FEW_FILES_THRESHOLD), default=(0, 0)
    )
    n_scan_tasks = min(n_row_groups, math.ceil(size_bytes / _MIN_BYTES_PER_SCAN_TASK))
    n_partitions = min(n_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK))
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > max(1, 1.5 * n_scan_tasks)
        else df
    )


def broadcast_if_small(lookup: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Broadcast a narrow table of at most `MAX_BROADCAST_ROWS` rows, leaving larger ones to a shuffle join.

    Triggers a count unless `n_rows` provides an upper bound.
    """
    n_rows = lookup.count() if n_rows is None else n_rows
    return F.broadcast(lookup) if n_rows <= MAX_BROADCAST_ROWS else lookup


def top_n_by_frequency(
    counts: DataFrame, frequency_col: str, key: str, n: int
) -> DataFrame:
    """Return the top `n` rows by the integer column `frequency_col`, breaking ties by ascending `key`."""
    return (
        filter_top_n_candidates(counts, F.col(frequency_col), n)
        .orderBy(F.desc(frequency_col), key)
        .limit(n)
    )


def filter_top_n_candidates(df: DataFrame, score: Column, n: int) -> DataFrame:
    """Return a superset of the top `n` rows by `score`, a low-cardinality integer column.

    A plain top-n sends n rows from every partition to a single task. With many partitions, a histogram of the
    scores is used to find the cutoff first, so only rows at or above it are sent.
    """
    if n * target_parallelism(df.sparkSession) <= _MAX_GATHERED_ROWS:
        return df
    histogram = df.groupBy(score.alias("level")).count()
    cumulative = histogram.selectExpr(
        "level", "sum(count) OVER (ORDER BY level DESC) - count AS n_ahead"
    )
    return df.filter(
        score >= cumulative.filter(f"n_ahead < {n:d}").agg(F.min("level")).scalar()
    )


def left_join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on a non-null key that is unique in `lookup` and may be heavily skewed in `df`."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, "left")
    lookup_with_counts = (
        df.groupBy(key).agg(F.count("*").alias("n_uses")).join(lookup, key, "left")
    )
    return skew_join(df, lookup_with_counts, key, "n_uses").drop("n_uses")


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Inner join to a lookup with one row per key, where `frequency_col` holds the key's frequency in `df`.

    The `HOT_KEYS` most frequent keys use a broadcast join, so their rows are never shuffled to a single task.
    """
    hot_keys = F.broadcast(lookup.orderBy(F.desc(frequency_col), key).limit(HOT_KEYS))
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "left_anti").join(lookup, key)
    )
