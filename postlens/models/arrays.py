"""Helpers for converting numeric data between Spark, Arrow and NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a model table to the driver for distribution to executors. Raise if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"More than {max_rows} {description} do not fit in the memory of a task."
        )
    return table


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    widths = np.unique(np.diff(vectors.offsets))
    if len(widths) > 1:
        raise ValueError(f"Vectors have different widths: {widths.tolist()}")
    return vectors.flatten().to_numpy().reshape(len(vectors), widths.max(initial=0))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)
