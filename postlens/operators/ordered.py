"""Running aggregates over ordered groups, including skewed groups that are too large for a single task.

A standard window processes each group in one task. Here, large groups are split into contiguous slices. Each
slice is pre-aggregated, and a window over those partial aggregates gives each slice its starting value.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postlens.defaults import SEED

MAX_SLICES = 4096
LEAST_ROWS_PER_SLICE = 5000
_MIN_SPLITS_PER_GROUP = 3


@dataclass(frozen=True)
class RunningAggregate:
    """A SQL expression and the templates that aggregate it over a window and over an entire slice."""

    value: str
    in_window: str
    over_slice: str


def preceding_sum(value: str) -> RunningAggregate:
    """Build an aggregate for the sum of `value` over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, "coalesce(sum({name}) OVER {window}, 0)", "sum({name})"
    )


def preceding_first(value: str) -> RunningAggregate:
    """Build an aggregate for the first non-null `value` among preceding rows."""
    slice_template = "min_by({name}, struct({order})) FILTER (WHERE {name} IS NOT NULL)"
    return RunningAggregate(value, "first({name}, true) OVER {window}", slice_template)


def preceding_last(value: str) -> RunningAggregate:
    """Build an aggregate for the last non-null `value` among preceding rows."""
    slice_template = "max_by({name}, struct({order})) FILTER (WHERE {name} IS NOT NULL)"
    return RunningAggregate(value, "last({name}, true) OVER {window}", slice_template)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slice_id: Column | None,
) -> DataFrame:
    """Add a column for each aggregate over the preceding rows, partitioned by `keys` and sorted by `order`.

    `order` must be unique within a group. `slice_id` must be non-decreasing along `order` within a group,
    or null for groups that are not split. The choice of slices does not affect the result.
    """
    inputs = df.selectExpr(
        "*", *[f"{agg.value} AS {name}" for name, agg in aggregates.items()]
    )
    if slice_id is None:
        return _apply_window_aggregates(inputs, keys, order, aggregates)

    sliced = inputs.withColumn("_slice", slice_id)
    partial_aggs = [
        F.expr(f"{agg.over_slice.format(name=name, order=', '.join(order))} AS {name}")
        for name, agg in aggregates.items()
    ]
    per_slice = (
        sliced.filter("_slice IS NOT NULL").groupBy(*keys, "_slice").agg(*partial_aggs)
    )
    seed_rows = _apply_window_aggregates(
        per_slice, keys, ["_slice"], aggregates
    ).selectExpr("*", "true AS _carried")
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    aggregated = _apply_window_aggregates(
        seeded, [*keys, "_slice"], ["_carried NULLS LAST", *order], aggregates
    )
    return aggregated.filter("_carried IS NULL").drop("_slice", "_carried")


def slice_skewed_groups(df: DataFrame, key: str, order: Sequence[str]) -> Column | None:
    """Return a slice id for `with_preceding_aggregates` that splits skewed groups evenly, or None if there are none.

    Boundaries come from a sample of at most `MAX_SLICES` rows, so each group is split in proportion to its size.
    `df` is scanned twice.
    """
    sort_keys = df.select(key, *order)
    n_rows = sort_keys.count()
    if n_rows < LEAST_ROWS_PER_SLICE * _MIN_SPLITS_PER_GROUP:
        return None
    sampled_keys = sort_keys.sample(
        min(1 / LEAST_ROWS_PER_SLICE, MAX_SLICES / n_rows), seed=SEED
    )
    serialized_keys = sampled_keys.selectExpr(
        f"xxhash64({key}) AS group_hash", "to_json(struct(*)) AS position"
    )
    sample = serialized_keys.orderBy(F.xxhash64("position")).limit(MAX_SLICES).collect()

    sample_counts = Counter(row.group_hash for row in sample)
    hot_key_hashes = {
        group_hash
        for group_hash, count in sample_counts.items()
        if count >= _MIN_SPLITS_PER_GROUP
    }
    if not hot_key_hashes:
        return None
    bounds = [row.position for row in sample if row.group_hash in hot_key_hashes]
    sorted_bounds = F.sort_array(
        F.from_json(F.lit(f"[{','.join(bounds)}]"), ArrayType(sort_keys.schema))
    )
    return F.when(
        F.xxhash64(key).isin(hot_key_hashes),
        _count_below(sorted_bounds, len(bounds), F.struct(key, *order)),
    )


def top_n_per_group(
    df: DataFrame, key: str, order: str, n: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `n` rows of each group by the SQL sort expression `order`, with a 1-based rank.

    For `n` up to 1,000, Spark applies the per-group limit within each task before the shuffle.
    """
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS {rank}"
    )
    return ranked.filter(f"{rank} <= {n:d}")


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"({partition_clause} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return df.withColumns(
        {
            name: F.expr(agg.in_window.format(name=name, window=window))
            for name, agg in aggregates.items()
        }
    )


def _count_below(sorted_values: Column, size: int, value: Column) -> Column:
    """Count the elements of `sorted_values` that are less than `value`, using binary search."""

    def search_step(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + stride - 1) < value, count + stride
        ).otherwise(count)

    strides = F.lit([1 << bit for bit in reversed(range(size.bit_length()))])
    return F.aggregate(strides, F.lit(0), search_step)
