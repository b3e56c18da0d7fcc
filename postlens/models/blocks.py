"""Iterative aggregation over a cached distributed matrix, where each pass sums into one model-sized array."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.models.arrays import to_list_array
from postlens.placement import target_parallelism

Block = tuple[np.ndarray, ...]
BlockAccumulator = Callable[[np.ndarray, Block], None]

MAX_COLLECTED_BYTES = 96 * 1024 * 1024
_CHUNK_BYTES = 2 * 1024 * 1024
_CHUNK_SCHEMA = "piece int, values binary"


class CachedBlocks:
    """Rows packed into blocks of arrays and cached to avoid converting them on every pass."""

    def __init__(self, packed_df: DataFrame, n_tasks: int):
        self._cached = packed_df
        self._packed = packed_df.coalesce(n_tasks)
        self._n_tasks = n_tasks

    def fill_cache(self) -> None:
        """Materialize the cache eagerly. Otherwise the first pass does so, using a second Python worker per task."""
        self._cached.count()

    def sum(
        self,
        add_fn: BlockAccumulator | Sequence[BlockAccumulator],
        shape: tuple[int, ...],
        dtype=np.float64,
    ) -> np.ndarray:
        """Accumulate all blocks into a zero-initialized array by calling `add_fn(total, block)` on each.

        Each task computes one partial sum. If their combined size exceeds `MAX_COLLECTED_BYTES`, they are split into
        chunks and reduced through a shuffle, so the driver collects a single total regardless of cluster size.

        Given several functions, each accumulates its own shard of the last axis, as split by `np.array_split`. Tasks
        are divided evenly among the shards, so each task holds and emits only one shard.
        """
        add_fns = [add_fn] if callable(add_fn) else add_fn
        result = np.zeros(shape, dtype)
        shard_shapes = [
            shard.shape for shard in np.array_split(result, len(add_fns), axis=-1)
        ]
        n_chunks = max(1, math.ceil(result.nbytes / len(add_fns) / _CHUNK_BYTES))
        tasks_per_shard = max(1, self._n_tasks // len(add_fns))

        def sum_blocks(
            shard_id: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shard_shapes[shard_id], dtype)
            for batch in batches:
                for block in batch.column(0):
                    add_fns[shard_id](total, pickle.loads(block.as_buffer()))
            for chunk_id, chunk in enumerate(
                np.array_split(total.ravel(), n_chunks), start=shard_id * n_chunks
            ):
                yield _serialize_chunk(chunk_id, chunk)

        def sum_chunks(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_chunk(
                key[0].as_py(),
                sum(chunk for _, chunk in _deserialize_chunks(batches, dtype)),
            )

        blocks = self._cached.coalesce(tasks_per_shard)
        shard_dfs = [
            blocks.mapInArrow(partial(sum_blocks, shard_id), _CHUNK_SCHEMA)
            for shard_id in range(len(add_fns))
        ]
        totals = reduce(DataFrame.unionByName, shard_dfs)
        if tasks_per_shard * result.nbytes > MAX_COLLECTED_BYTES:
            by_chunk = totals.repartition(
                min(len(add_fns) * n_chunks, self._n_tasks), "piece"
            ).groupBy("piece")
            totals = by_chunk.applyInArrow(sum_chunks, _CHUNK_SCHEMA)

        shards = [np.zeros(shard_shape, dtype) for shard_shape in shard_shapes]
        chunk_views = [
            view
            for shard in shards
            for view in np.array_split(shard.reshape(-1), n_chunks)
        ]
        for chunk_id, chunk in _deserialize_chunks(
            totals.toArrow().to_batches(), dtype
        ):
            chunk_views[chunk_id] += chunk
        return np.concatenate(shards, axis=-1, out=result)

    def lowest(
        self,
        get_candidates: Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]],
    ) -> pa.Array:
        """Return the row with the minimum key per group. `get_candidates(block)` returns group ids, keys and rows."""

        def find_partition_minima(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            running_min = []
            for batch in batches:
                for block in batch.column(0):
                    block_min = _min_per_group(
                        *get_candidates(pickle.loads(block.as_buffer()))
                    )
                    running_min = [
                        _min_per_group(
                            *map(
                                np.concatenate,
                                zip(block_min, *running_min, strict=True),
                            )
                        )
                    ]
            for group_ids, keys, rows in running_min:
                yield pa.record_batch(
                    {
                        "contest": group_ids,
                        "key": keys,
                        "row": to_list_array(rows.astype(np.float64)),
                    }
                )

        partition_minima = self._packed.mapInArrow(
            find_partition_minima, "contest long, key double, row array<double>"
        )
        global_minima = partition_minima.groupBy("contest").agg(
            F.min_by("row", "key").alias("row")
        )
        return global_minima.toArrow().sort_by("contest")["row"].combine_chunks()


@contextmanager
def cached_blocks(
    rows: DataFrame,
    pack: Callable[[pa.RecordBatch], Iterable[Block]],
    max_tasks: int | None = None,
) -> Iterator[CachedBlocks]:
    """Pack each batch of `rows` into cached blocks. After executor loss, missing blocks are recomputed from `rows`."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pack(batch):
                yield pa.record_batch(
                    {"block": [pickle.dumps(tuple(block), pickle.HIGHEST_PROTOCOL)]}
                )

    n_tasks = target_parallelism(rows.sparkSession)
    packed_df = rows.mapInArrow(pack_partition, "block binary").persist()
    try:
        yield CachedBlocks(packed_df, min(n_tasks, max_tasks or n_tasks))
    finally:
        packed_df.unpersist()


def _min_per_group(group_ids: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> Block:
    order = np.lexsort((keys, group_ids))
    min_indices = order[np.unique(group_ids[order], return_index=True)[1]]
    return group_ids[min_indices], keys[min_indices], rows[min_indices]


def _serialize_chunk(chunk_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"piece": pa.array([chunk_id], pa.int32()), "values": [values.tobytes()]}
    )


def _deserialize_chunks(
    batches: Iterable[pa.RecordBatch], dtype
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for chunk_id, values in zip(
            batch["piece"].to_pylist(), batch["values"], strict=True
        ):
            yield chunk_id, np.frombuffer(values.as_buffer(), dtype)
