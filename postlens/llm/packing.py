"""Best-fit packing of documents into training sequences, splitting only documents that exceed the sequence length.

Texts are tokenized once and their pieces are materialized. Packing shuffles only the piece lengths: they are
hash-partitioned into pools of bounded size, so each pool follows the corpus's length distribution, and each pool is
packed by bin completion.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import bin_completion
from postlens.llm.batches import lengths_to_offsets, concat_ranges, to_binary_array
from postlens.llm.documents import select_texts
from postlens.llm.tokenizing import EncodedBatch, Vocabulary
from postlens.sources.scratch import ScratchDirectory

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 100_000
STEPS_PER_PIECE = 20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class PackingResult:
    """Materialized `pieces` with their token ids, and their placements (`places`). The join key is `piece_key`."""

    pieces: DataFrame
    places: DataFrame

    def placed_pieces(self, *extra_cols: Column | str) -> DataFrame:
        """Return each piece's `doc_id`, `piece`, `start`, `length`, `extra_cols`, `sequence_id` and `offset`.

        `extra_cols` are evaluated before the join and can use the piece's `ids` (little-endian uint32 values).
        """
        pieces = self.pieces.select(
            "piece_key", "doc_id", "piece", "start", "length", *extra_cols
        )
        return pieces.join(self.places, "piece_key").drop("piece_key")

    def sequences(self) -> DataFrame:
        """Return one row per sequence: `sequence_id`, unpadded `ids`, and its pieces' `doc_ids` and `offsets`."""
        parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        return (
            self.placed_pieces("ids")
            .groupBy("sequence_id")
            .agg(parts)
            .select(
                "sequence_id",
                F.aggregate(
                    "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ).alias("ids"),
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.offset").alias("offsets"),
            )
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> PackingResult:
    """Pack each row's full `text`, followed by the EOS token, into sequences of at most `capacity` tokens.

    Longer documents are split into pieces of `capacity` tokens plus a remainder. `steps_per_piece` sets the search
    budget for improving a pool's packing; every piece is placed regardless. A null text is treated as empty and
    yields one token. Rows with a null or duplicate `doc_id` are packed normally, other columns are ignored, and empty
    input yields no pieces. Pieces of equal length are assigned to slots in `doc_id` order.
    """
    spark = documents.sparkSession
    scratch = ScratchDirectory(spark)
    encode = vocabulary.encoder(spark)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_into_pieces(batch, capacity) for batch in encode(batches))

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _assign_placements(pool, capacity, steps_per_piece)

    pieces = (
        select_texts(documents)
        .mapInArrow(encode_and_split, _PIECE_SCHEMA)
        .withColumn("piece_key", F.monotonically_increasing_id())
    )
    pieces = scratch.materialize(pieces)
    full = pieces.filter(F.col("length") == capacity).selectExpr(
        "piece_key", "piece_key AS sequence_id", "0L AS offset"
    )
    short_pieces = pieces.filter(F.col("length") < capacity).select(
        "piece_key", "doc_id", "length"
    )
    n_pools = max(1, math.ceil(short_pieces.count() / pieces_per_pool))
    pools = short_pieces.withColumn(
        "pool", F.pmod(F.xxhash64("piece_key"), F.lit(n_pools))
    )
    pools = pools.repartition(
        max(n_pools, spark.sparkContext.defaultParallelism), "pool"
    ).groupBy("pool")
    packed = scratch.materialize(
        pools.applyInArrow(pack_pool, "piece_key long, sequence_id long, offset long")
    )
    return PackingResult(pieces, full.unionByName(packed))


def _split_into_pieces(batch: EncodedBatch, capacity: int) -> pa.RecordBatch:
    n_pieces = -(-np.diff(batch.bounds) // capacity)
    doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    bounds = np.append(batch.bounds[doc_idx] + piece_idx * capacity, len(batch.ids))
    return pa.record_batch(
        {
            "doc_id": batch.doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(bounds),
            "ids": to_binary_array(batch.ids, bounds).cast(pa.binary()),
        }
    )


def _assign_placements(pool: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack a pool's lengths and assign each slot a piece of that length. `sequence_id` is the first piece's key."""
    pool = pool.sort_by(
        [("length", "ascending"), ("doc_id", "ascending"), ("piece_key", "ascending")]
    )
    bins = bin_completion.pack_bins(
        pool["length"].to_numpy(), capacity, steps_per_piece
    )
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    n_slots = np.fromiter(map(len, bins), np.int64)
    keys = np.empty(len(lengths), np.int64)
    keys[np.argsort(lengths, kind="stable")] = pool["piece_key"].to_numpy()
    bin_starts = np.repeat(lengths_to_offsets(n_slots)[:-1], n_slots)
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "piece_key": keys,
            "sequence_id": keys[bin_starts],
            "offset": offsets[:-1] - offsets[bin_starts],
        }
    )
