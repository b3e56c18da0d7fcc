"""Serialise small records into binary packs for shuffling, since per-row overhead would exceed the payload."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.batches import BYTES_PER_BATCH, bounded_slices, run_starts
from postlens.llm.words import mix64
from postlens.placement import target_parallelism

PACK_SCHEMA = "bucket int, pack binary"

_BUCKETS_PER_TASK = 8
_BYTES_PER_CHUNK_GROUP = 12 << 20


def build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from one column per field of `dtype`."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each 64-bit key to a bucket."""
    return ((mix64(keys.view(np.uint64)) >> 32) * n_buckets >> 32).astype(np.int32)


def pack_records(records: np.ndarray) -> bytes:
    """Serialise records as byte planes (all first bytes, then all second bytes, etc.) for better compression."""
    return np.ascontiguousarray(
        records.view(np.uint8).reshape(-1, records.itemsize).T
    ).tobytes()


def unpack_records(packs: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialise zero or more packs into a single array of records."""
    planes = [
        np.frombuffer(pack, np.uint8).reshape(dtype.itemsize, -1)
        for pack in (b"", *packs)
    ]
    return np.ascontiguousarray(np.hstack(planes).T).reshape(-1).view(dtype)


def pack_by_bucket(
    chunks: Iterable[np.ndarray], key: str, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket records by the hash of their `key` field and yield small batches of `PACK_SCHEMA` rows."""
    for group in group_chunks_by_size(chunks):
        yield from _pack_chunk_group(group, key, n_buckets)


def _pack_chunk_group(
    chunks: list[np.ndarray], key: str, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    buckets = np.concatenate(
        [assign_buckets(chunk[key], n_buckets) for chunk in chunks]
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket_starts = run_starts(buckets[order])
    buckets = buckets[order[bucket_starts]]
    bounds = np.append(bucket_starts, len(order))
    records = np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )
    for batch_slice in bounded_slices(
        np.diff(bounds) * records.itemsize, BYTES_PER_BATCH
    ):
        ranges = pairwise(bounds[batch_slice.start : batch_slice.stop + 1].tolist())
        packs = [
            pack_records(records.take(order[start:stop])) for start, stop in ranges
        ]
        yield pa.record_batch(
            {"bucket": buckets[batch_slice], "pack": pa.array(packs, pa.binary())}
        )


def group_chunks_by_size[Chunk: (bytes, np.ndarray)](
    chunks: Iterable[Chunk],
) -> Iterator[list[Chunk]]:
    """Group consecutive non-empty chunks, flushing each group once it reaches `_BYTES_PER_CHUNK_GROUP`."""
    group, n_bytes = [], 0
    for chunk in filter(len, chunks):
        group.append(chunk)
        if (n_bytes := n_bytes + memoryview(chunk).nbytes) >= _BYTES_PER_CHUNK_GROUP:
            yield group
            group, n_bytes = [], 0
    if group:
        yield group


def repartition_by_bucket(n_buckets: int, *sides: DataFrame) -> DataFrame:
    """Union `PACK_SCHEMA` DataFrames and co-locate their packs by bucket. Read each partition with `iter_buckets`."""
    tagged = [
        side.selectExpr("bucket", f"{side_idx:d} AS side", "pack")
        for side_idx, side in enumerate(sides)
    ]
    n_partitions = max(
        target_parallelism(sides[0].sparkSession), n_buckets // _BUCKETS_PER_TASK
    )
    unioned = reduce(DataFrame.unionByName, tagged)
    return unioned.repartitionById(n_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )


def iter_buckets(
    batches: Iterable[pa.RecordBatch], n_sides: int
) -> Iterator[list[list[bytes]]]:
    """Yield each bucket's packs, grouped by side, from the output of `repartition_by_bucket`."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2], strict=True
        )
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        packs_by_side = [[] for _ in range(n_sides)]
        for _, side, pack in bucket_rows:
            packs_by_side[side].append(pack.as_py())
        yield packs_by_side
