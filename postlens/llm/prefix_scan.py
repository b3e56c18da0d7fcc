"""Two-level prefix scans that avoid sending all rows of a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_col: str,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add `NAME_before`, the exclusive running sum or maximum, for each column in `sums` and `maxima`.

    Both aggregates start at 0. Rows are grouped by `group_cols` and ordered by `block_col`, then `order_col`. Each
    block is scanned independently, and a second scan over the per-block totals carries them across blocks.
    """
    keys = [*group_cols, block_col]
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys).orderBy(order_col).rowsBetween(*preceding_frame)
    )
    group_window = (
        Window.partitionBy(*group_cols).orderBy(block_col).rowsBetween(*preceding_frame)
    )
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    def build_prefix_cols(window, suffix: str) -> dict:
        return {
            f"{name}_{suffix}": F.coalesce(agg_fn(name).over(window), F.lit(0))
            for name, agg_fn in agg_fns.items()
        }

    block_totals = df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
    block_prefixes = block_totals.withColumns(
        build_prefix_cols(group_window, "carried")
    ).drop(*agg_fns)
    combined_cols = {
        **{
            f"{name}_before": F.col(f"{name}_before") + F.col(f"{name}_carried")
            for name in sums
        },
        **{
            f"{name}_before": F.greatest(f"{name}_before", f"{name}_carried")
            for name in maxima
        },
    }
    joined = df.withColumns(build_prefix_cols(block_window, "before")).join(
        block_prefixes, keys
    )
    return joined.withColumns(combined_cols).drop(
        *(f"{name}_carried" for name in agg_fns)
    )
