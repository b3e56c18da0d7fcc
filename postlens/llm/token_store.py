"""Binary storage for a tokenized corpus, sorted by `doc_id`, with random access to tokens without block decoding.

Each task writes one `.dac` file, a sequence of segments holding whole documents. Segment layout, in little-endian
64-bit words:

    header: the magic number `PLDAC001`, the document count, and the number of leading documents with a null id
    document ids, followed by their token offsets
    tokens, as directly addressable codes (see `addressable_codes`)

The folder's Parquet manifest records each segment's file, byte range, and start position in the global token stream.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import addressable_codes, token_files
from postlens.llm.addressable_codes import WORD, AddressableCodes
from postlens.llm.batches import bounded_slices, run_starts, to_binary_array
from postlens.llm.documents import text_column
from postlens.llm.prefix_scan import with_prefix_aggregates
from postlens.llm.tokenizing import TOKEN_DTYPE, EncodedBatch, Vocabulary
from postlens.placement import target_parallelism
from postlens.sources.scratch import temporary_scratch

_MAGIC_NUMBER = int.from_bytes(b"PLDAC001", "little")
_SEGMENT_SCHEMA = (
    "part long, file string, byte_offset long, n_bytes long, n_tokens long"
)
_SEGMENTS_PER_TASK = 64
_TOKENS_PER_BATCH = 1 << 18
_POSITIONS_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class _Segment:
    doc_ids: pa.Array
    bounds: np.ndarray
    codes: AddressableCodes

    @classmethod
    def open(cls, uri: str, byte_offset: int, n_bytes: int) -> "_Segment":
        words = np.frombuffer(token_files.read_range(uri, byte_offset, n_bytes), "<i8")
        magic, n_documents, n_null_ids = words[:3].tolist()
        if magic != _MAGIC_NUMBER:
            raise ValueError(f"{uri} has no token segment at byte {byte_offset}.")
        doc_ids, offsets, codes = np.split(
            words[3:], [n_documents, 2 * n_documents + 1]
        )
        null_mask = np.arange(n_documents) < n_null_ids
        return cls(
            pa.array(doc_ids, mask=null_mask),
            offsets,
            AddressableCodes(codes.view(WORD)),
        )

    @staticmethod
    def serialized(batch: EncodedBatch, widths: tuple[int, ...] | None) -> np.ndarray:
        header = [_MAGIC_NUMBER, len(batch.doc_ids), batch.doc_ids.null_count]
        metadata = np.concatenate(
            [header, batch.doc_ids.fill_null(0).to_numpy(), batch.bounds]
        ).astype("<i8")
        return np.concatenate(
            [metadata.view(WORD), addressable_codes.encode(batch.ids, widths)]
        )


def write_token_store(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    widths: tuple[int, ...] | None = None,
) -> "TokenStore":
    """Tokenize each `text` without truncation, append the end-of-document id, and write a store to a new folder.

    Chunk `widths` are in bits and default to those that minimize each segment's size. Null text is treated as empty.
    Rows with a null `doc_id` sort first. Rows with a duplicate `doc_id` are all kept, ordered by text hash.
    Other columns are ignored. An empty DataFrame produces an empty store.
    """
    spark = documents.sparkSession
    uri = token_files.resolve_new_folder_uri(spark, folder)
    encode = vocabulary.encoder(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode(batches)
        if (first_batch := next(encoded_batches, None)) is None:
            return
        with token_files.task_file(uri, ".dac") as (file_uri, stream):
            for batch in chain([first_batch], encoded_batches):
                location = {
                    "part": TaskContext.get().partitionId(),
                    "file": file_uri.rpartition("/")[2],
                }
                byte_range = {
                    "byte_offset": stream.tell(),
                    "n_bytes": stream.write(_Segment.serialized(batch, widths)),
                }
                yield pa.RecordBatch.from_pylist(
                    [location | byte_range | {"n_tokens": len(batch.ids)}]
                )

    texts = documents.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    with temporary_scratch(spark) as scratch:
        segments = scratch.materialize(
            texts.orderBy("doc_id", F.xxhash64("text")).mapInArrow(
                write_partition, _SEGMENT_SCHEMA
            )
        )
        manifest_df = with_prefix_aggregates(
            segments, [], "part", "byte_offset", sums=["n_tokens"]
        )
        token_files.commit_manifest(
            manifest_df.withColumnRenamed("n_tokens_before", "start").drop("part"),
            folder,
        )
    return TokenStore(spark, folder)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a folder written by `write_token_store`."""

    spark: SparkSession
    folder: str

    def segments(self) -> DataFrame:
        """Return the manifest, with columns `file`, `byte_offset`, `n_bytes`, `n_tokens` and `start`."""
        return token_files.read_manifest(self.spark, self.folder)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian uint32 values)."""
        uri = token_files.resolve_folder_uri(self.spark, self.folder)
        segments = self.segments()

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                segment = _Segment.open(
                    f"{uri}/{row['file']}", row["byte_offset"], row["n_bytes"]
                )
                for doc_slice in bounded_slices(
                    np.diff(segment.bounds), _TOKENS_PER_BATCH
                ):
                    offsets = segment.bounds[doc_slice.start : doc_slice.stop + 1]
                    ids = segment.codes.between(
                        int(offsets[0]), int(offsets[-1])
                    ).astype(TOKEN_DTYPE, copy=False)
                    yield pa.record_batch(
                        {
                            "doc_id": segment.doc_ids[doc_slice],
                            "start": row["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_binary_array(ids, offsets - offsets[0]).cast(
                                pa.binary()
                            ),
                        }
                    )

        n_segments = segments.count()
        n_tasks = max(
            1,
            min(n_segments, target_parallelism(self.spark)),
            math.ceil(n_segments / _SEGMENTS_PER_TASK),
        )
        return segments.repartition(n_tasks).mapInArrow(
            read_segments, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up `doc_id` and `token_id` for each distinct `position`, dropping null and out-of-range positions."""
        uri = token_files.resolve_folder_uri(self.spark, self.folder)

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group_starts = run_starts(batch["start"].to_numpy())
                positions_by_segment = np.split(
                    batch["position"].to_numpy(), group_starts[1:]
                )
                for row, global_positions in zip(
                    batch.take(group_starts).to_pylist(),
                    positions_by_segment,
                    strict=False,
                ):
                    segment = _Segment.open(
                        f"{uri}/{row['file']}", row["byte_offset"], row["n_bytes"]
                    )
                    local_positions = global_positions - row["start"]
                    doc_ids = segment.doc_ids.take(
                        np.searchsorted(segment.bounds, local_positions, side="right")
                        - 1
                    )
                    token_ids = segment.codes.take(local_positions).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "position": global_positions,
                            "doc_id": doc_ids,
                            "token_id": token_ids,
                        }
                    )

        buckets_sql = f"sequence(start div {_POSITIONS_PER_BUCKET}, (start + n_tokens - 1) div {_POSITIONS_PER_BUCKET})"
        return (
            positions.select(F.col("position").cast("long"))
            .distinct()
            .withColumn("bucket", F.expr(f"position div {_POSITIONS_PER_BUCKET}"))
            .join(
                self.segments().withColumn("bucket", F.explode(F.expr(buckets_sql))),
                "bucket",
            )
            .filter("position >= start AND position < start + n_tokens")
            .sortWithinPartitions("position")
            .mapInArrow(lookup_tokens, "position long, doc_id long, token_id long")
        )
