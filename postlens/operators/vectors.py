"""Normalize and pad external vectors to match the vector table's format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import EMBEDDING_DIM
from postlens.functions.columns import prevent_filter_pushdown
from postlens.functions.vectors import (
    euclidean_norm,
    is_finite,
    unit_length,
    zero_padded,
)


def with_width_and_norm(df: DataFrame, column: str) -> DataFrame:
    """Add the dimension (`width`) and L2 norm (`norm`) of a vector column."""
    return df.withColumns(
        {
            "width": F.array_size(column),
            "norm": prevent_filter_pushdown(euclidean_norm(column)),
        }
    )


def normalize_and_pad(
    df: DataFrame, column: str, target_dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Replace a vector column with its original `width` and `norm`, and a `unit_vector` padded to `target_dim`.

    Rows whose vector is null or contains a null or non-finite value are dropped.
    """
    with_norm = with_width_and_norm(df.filter(is_finite(column)), column)
    return with_norm.withColumn(
        "unit_vector", zero_padded(unit_length(column, "norm"), target_dim)
    ).drop(column)
