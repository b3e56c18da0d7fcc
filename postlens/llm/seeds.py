"""Seeds: hashed word n-grams used as join keys to find documents that share a passage."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import (
    lengths_to_offsets,
    run_starts,
    sorted_distinct,
    text_batches,
)
from postlens.llm.packs import (
    PACK_SCHEMA,
    repartition_by_bucket,
    pack_by_bucket,
    build_records,
    unpack_records,
    iter_buckets,
)
from postlens.llm.words import hash_ngrams, mix64, split_on_whitespace
from postlens.placement import skew_join, target_parallelism
from postlens.sources.scratch import ScratchDirectory

ANCHOR_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("source_id", "<i8"),
        ("source_place", "<i4"),
        ("holders", "<i4"),
    ]
)

_SEED_DTYPE = np.dtype([("seed", "<i8"), ("doc_id", "<i8"), ("place", "<i4")])
_TEXT_BYTES_PER_BUCKET = 4 << 20
_PASSES = 2


def compute_minimizers(
    documents: pa.RecordBatch, seed_words: int, window: int
) -> pa.RecordBatch:
    """Select the n-grams of `seed_words` words with the minimum hash in each sliding `window` (Roberts et al., 2004).

    Texts that share `seed_words + window - 1` consecutive words are guaranteed to share a seed. In repetitive text,
    consecutive repeats of a seed are kept only twice per `window` positions, which still covers every window.
    """
    words = split_on_whitespace(documents["text"])
    ngram_hashes = hash_ngrams(words.hashes(), seed_words) | 1
    # N-grams that span a document boundary get the lowest possible hash, so their windows select no other n-gram.
    boundary_indices = (words.bounds[1:, None] - np.arange(1, seed_words)).ravel()
    ngram_hashes[
        boundary_indices[
            (boundary_indices >= 0) & (boundary_indices < len(ngram_hashes))
        ]
    ] = 0
    window_minima = _sliding_window_reduce(
        np.minimum, np.pad(ngram_hashes, window - 1), window
    )
    selected = np.flatnonzero(
        (ngram_hashes == _sliding_window_reduce(np.maximum, window_minima, window))
        & (ngram_hashes > 0)
    )

    doc_indices = words.owners()[selected]
    seeds = ngram_hashes[selected].view(np.int64)
    positions = (selected - words.bounds[doc_indices]).astype(np.int32)
    minimizers = pa.record_batch(
        {
            "seed": seeds,
            "doc_id": documents["doc_id"].take(doc_indices),
            "place": positions,
        }
    )
    if window == 1:
        return minimizers
    starts = run_starts(seeds, doc_indices, positions // window)
    return minimizers.take(
        sorted_distinct(
            np.concatenate([starts, starts + np.diff(starts, append=len(seeds)) - 1])
        )
    )


def anchors(seeds: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the `doc_id` and `place` of every occurrence of a seed shared by multiple documents.

    Each occurrence is joined only to the seed's first occurrence (`source_id`, `source_place`), so a seed in a million
    documents produces a million rows.
    """
    seed_stats = seeds.groupBy("seed").agg(
        F.min(F.struct("doc_id", "place")).alias("first"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("n"),
    )
    shared_seeds = seed_stats.filter("first.doc_id < last_id")
    shared_seeds = shared_seeds.selectExpr(
        "seed", "first.doc_id AS source_id", "first.place AS source_place", "n"
    )
    return skew_join(seeds, scratch.materialize(shared_seeds), "seed", "n").drop(
        "seed", "n"
    )


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the bucket count needed to saturate the cluster and fit each bucket's texts or seeds in task memory."""
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    return max(
        target_parallelism(texts.sparkSession), n_bytes // _TEXT_BYTES_PER_BUCKET
    )


def find_text_anchors(
    texts: DataFrame,
    seed_words: int,
    window: int,
    n_buckets: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the `anchors` of the texts' minimizers as packed `ANCHOR_DTYPE` records, bucketed by `doc_id`.

    Seeds that always occur side by side have the same `holders` hash. One seed per word takes more space than the
    texts, so the join runs in several passes, each over one shard of the hashes. Sparse seeds need only one pass.
    """
    seeds_per_word = 2 / (window + 1)
    n_passes = math.ceil(_PASSES * seeds_per_word)

    def iter_seeds(
        shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        for batch in text_batches(batches):
            columns = [
                column.to_numpy()
                for column in compute_minimizers(batch, seed_words, window).columns
            ]
            shard_rows = np.flatnonzero(
                (columns[0] >> 32).astype(np.uint16) % n_passes == shard_id
            )
            yield build_records(
                _SEED_DTYPE, *(column[shard_rows] for column in columns)
            )

    def pack_seeds(
        shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return pack_by_bucket(iter_seeds(shard_id, batches), "seed", n_buckets)

    def join_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_anchors = (
            _find_bucket_anchors(unpack_records(packs, _SEED_DTYPE))
            for (packs,) in iter_buckets(batches, 1)
        )
        return pack_by_bucket(bucket_anchors, "doc_id", n_buckets)

    shards = (
        repartition_by_bucket(
            n_buckets, texts.mapInArrow(partial(pack_seeds, shard_id), PACK_SCHEMA)
        )
        for shard_id in range(n_passes)
    )
    return reduce(
        DataFrame.unionByName,
        [
            scratch.materialize(shard.mapInArrow(join_seeds, PACK_SCHEMA))
            for shard in shards
        ],
    )


def filter_shared_seeds(records: np.ndarray) -> np.ndarray:
    """Return the records whose `seed` occurs with more than one `doc_id`, sorted by seed."""
    seeds = records["seed"].copy()
    order = np.argsort(seeds)
    seeds = seeds[order]
    is_duplicate = np.pad(seeds[1:] == seeds[:-1], 1)
    duplicate_indices = np.flatnonzero(is_duplicate[:-1] | is_duplicate[1:])
    order = order[duplicate_indices]
    starts = run_starts(seeds[duplicate_indices])
    doc_ids = records["doc_id"].take(order)
    counts = np.diff(starts, append=len(order))
    doc_changes = lengths_to_offsets(doc_ids[1:] != doc_ids[:-1])
    return records.take(
        order[np.repeat(doc_changes[starts + counts - 1] > doc_changes[starts], counts)]
    )


def _find_bucket_anchors(records: np.ndarray) -> np.ndarray:
    records = filter_shared_seeds(records)
    doc_ids = records["doc_id"]
    positions = records["place"]
    starts = run_starts(records["seed"])
    counts = np.diff(starts, append=len(records))

    def aggregate_over_seed(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reducer.reduceat(values, starts), counts)

    source_ids = aggregate_over_seed(np.minimum, doc_ids)
    source_positions = aggregate_over_seed(
        np.minimum, np.where(doc_ids == source_ids, positions, np.iinfo(np.int32).max)
    )
    occurrence_hashes = mix64(
        mix64(doc_ids.view(np.uint64))
        + (positions - source_positions).astype(np.uint64)
    )
    occurrence_set_hashes = aggregate_over_seed(np.add, occurrence_hashes).astype(
        np.int32
    )
    return build_records(
        ANCHOR_DTYPE,
        doc_ids,
        positions,
        source_ids,
        source_positions,
        occurrence_set_hashes,
    )


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Compute the minimum or maximum over each sliding window of `width` values, doubling the span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = reducer(values[:-step], values[step:])
        span = span + step
    return values
