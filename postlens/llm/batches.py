"""Helpers for processing Arrow batches within a task using bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from postlens.session import temporary_setting

TEXT_BYTES_PER_SLICE = 1 << 20
BYTES_PER_BATCH = 1 << 19
_BYTES_PER_ROW = 256


def cache_per_worker[Value](
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast `factory` and return a getter that calls it once per Python worker, caching the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        if "value" not in broadcast.value:
            broadcast.value["value"] = pickle.loads(broadcast.value["make"])()
        return broadcast.value["value"]

    return get_or_create


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches Spark sends to Python to 512 KiB instead of 64 MiB.

    Several copies of each batch are held off-heap, where the executor memory setting does not apply.
    """
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH)
    )


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total cost of at most `limit`. An element over the limit gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + limit, side="right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int = TEXT_BYTES_PER_SLICE, release: bool = True
) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` each, without splitting any text.

    Workers are reused across tasks, so if `release` is set, unused memory is returned to the OS afterwards.
    """
    yield from bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, max_bytes
    )
    if release:
        _release_unused_memory()


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches using `text_slices` on the `text` column. Release memory once at the end, not per batch."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], release=False)
        )
    _release_unused_memory()


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def python_values(values: pa.Array) -> list:
    """Convert nested non-null integers and binaries to a list, column by column. Much faster than `to_pylist`."""
    if pa.types.is_struct(values.type):
        names = [field.name for field in values.type]
        columns = map(python_values, values.flatten())
        return [
            dict(zip(names, row, strict=True)) for row in zip(*columns, strict=True)
        ]
    if pa.types.is_integer(values.type):
        return values.to_numpy().tolist()
    if pa.types.is_list(values.type):
        items, offsets = python_values(values.flatten()), lengths_to_offsets(
            values.value_lengths().to_numpy()
        )
    else:
        data, offsets = to_bytes_and_offsets(values)
        items = data.tobytes()
    return [items[start:stop] for start, stop in pairwise(offsets.tolist())]


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Null is treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the bytes of `values` between consecutive element `offsets`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. For integers, this is much faster than the hash table in `np.unique`."""
    values = np.sort(values)
    return values[run_starts(values)]
