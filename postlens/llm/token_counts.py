"""Count tokens per document in unindexed flat token files by scanning for separators.

A flat file is a sequence of little-endian token ids, with an end-of-document id after each document. Files are split
into blocks that are scanned independently. A prefix scan over per-block summaries then gives the start offset and
ordinal of each block's first document, however many blocks that document spans.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import token_files
from postlens.llm.documents import select_texts
from postlens.llm.prefix_scan import with_prefix_aggregates
from postlens.llm.tokenizing import Vocabulary
from postlens.placement import broadcast_if_small, target_parallelism
from postlens.sources.scratch import ScratchDirectory

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_TASK = 32
_BLOCKS_PER_SCAN_PARTITION = 4096
_BLOCK_SCHEMA = "path string, block long, n_ends long, last_end long, ends array<long>, open_end long"


@dataclass(frozen=True)
class FlatFormat:
    """Flat file layout: the end-of-document token id and the number of bytes per id."""

    separator: int
    id_bytes: int = 2

    def __post_init__(self):
        if self.id_bytes not in (2, 4) or not 0 <= self.separator < 256**self.id_bytes:
            raise ValueError(
                "Ids have 2 or 4 bytes, and the separator must be such an id."
            )

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "FlatFormat":
        return cls(vocabulary.end_id, 2 if vocabulary.largest_id() < 1 << 16 else 4)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")


def list_flat_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` and `n_bytes` of a directory's token files, written by any tool, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("path"), F.col("length").alias("n_bytes")
    )


def count_tokens(
    flat_files: DataFrame, layout: FlatFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Count the tokens of each document in the files that `flat_files` lists by `path` and `n_bytes`.

    Returns one row per document with `path`, `ordinal` (zero-based within the file), `start` (token offset), `n_tokens`
    (excluding the separator) and `terminated`. Two consecutive separators delimit a document of 0 tokens. Ids after a
    file's last separator form an unterminated document. Empty files and rows with a null `path` or `n_bytes` are
    skipped, duplicate listings are counted once, and other columns are ignored. A file truncated in the middle of an id
    raises an error.
    """
    scratch = ScratchDirectory(flat_files.sparkSession)
    blocks = _split_into_blocks(flat_files, layout, block_tokens)
    n_blocks = blocks.count()
    n_tasks = max(
        1,
        min(n_blocks, target_parallelism(flat_files.sparkSession)),
        math.ceil(n_blocks / _BLOCKS_PER_TASK),
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _find_block_separators(layout, block_tokens, **block)

    separators = scratch.materialize(
        blocks.repartition(n_tasks).mapInArrow(scan_blocks, _BLOCK_SCHEMA)
    )
    summaries = separators.select("path", "block", "n_ends", "last_end").withColumn(
        "stretch", F.expr(f"block div {_BLOCKS_PER_SCAN_PARTITION}")
    )
    prefix_aggs = with_prefix_aggregates(
        summaries, ["path"], "stretch", "block", sums=["n_ends"], maxima=["last_end"]
    )
    prefix_aggs = broadcast_if_small(
        prefix_aggs.select("path", "block", "n_ends_before", "last_end_before"),
        n_blocks,
    )
    spans_expr = "transform(ends, (stop, i) -> struct(if(i = 0, last_end_before, ends[i - 1]) AS start, stop))"
    terminated = ~F.col("span.stop").eqNullSafe(F.col("open_end"))
    return (
        separators.join(prefix_aggs, ["path", "block"])
        .select(
            "path",
            "n_ends_before",
            "open_end",
            F.posexplode(F.expr(spans_expr)).alias("place", "span"),
        )
        .select(
            "path",
            (F.col("n_ends_before") + F.col("place")).alias("ordinal"),
            "span.start",
            (F.col("span.stop") - F.col("span.start") - terminated.cast("long")).alias(
                "n_tokens"
            ),
            terminated.alias("terminated"),
        )
    )


def _split_into_blocks(
    flat_files: DataFrame, layout: FlatFormat, block_tokens: int
) -> DataFrame:
    truncation_error = F.raise_error(
        F.concat("path", F.lit(" ends within a token id."))
    )
    n_ids = F.when(
        F.col("n_bytes") % layout.id_bytes == 0,
        F.expr(f"n_bytes div {layout.id_bytes}"),
    ).otherwise(truncation_error)
    nonempty_files = (
        flat_files.select("path", "n_bytes").dropna().filter("n_bytes > 0").distinct()
    )
    return nonempty_files.select("path", n_ids.alias("n_ids")).withColumn(
        "block", F.explode(F.expr(f"sequence(0, (n_ids - 1) div {block_tokens:d})"))
    )


def _find_block_separators(
    layout: FlatFormat, block_tokens: int, path: str, n_ids: int, block: int
) -> pa.RecordBatch:
    """Return the token offset just after each separator in the block.

    If the file has no trailing separator, its last block also reports the end of the file, in `ends` and as `open_end`.
    """
    start = block * block_tokens
    stop = min(n_ids, (block + 1) * block_tokens)
    data = token_files.read_range(
        path, start * layout.id_bytes, (stop - start) * layout.id_bytes
    )
    is_end = np.frombuffer(data, layout.dtype) == layout.separator
    is_unterminated = stop == n_ids and not is_end[-1]
    is_end[-1] |= is_unterminated
    ends = np.flatnonzero(is_end) + start + 1
    return pa.record_batch(
        {
            "path": [path],
            "block": [block],
            "n_ends": [len(ends)],
            "last_end": [ends.max(initial=0)],
            "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
            "open_end": pa.array([stop if is_unterminated else None], pa.int64()),
        }
    )


@dataclass(frozen=True)
class FlatExport:
    """Flat files exported from a corpus. The manifest records document order, but not document offsets or lengths."""

    manifest: DataFrame
    layout: FlatFormat

    def files(self) -> DataFrame:
        """Return the `path` and `n_bytes` of each file."""
        return self.manifest.groupBy("path").agg(F.sum("n_bytes").alias("n_bytes"))

    def order(self) -> DataFrame:
        """Return the `path`, `ordinal` and `doc_id` of each document."""
        exploded = self.manifest.select(
            "path", "first_ordinal", F.posexplode("doc_ids").alias("place", "doc_id")
        )
        return exploded.select(
            "path", (F.col("first_ordinal") + F.col("place")).alias("ordinal"), "doc_id"
        )


def write_flat_files(
    documents: DataFrame, vocabulary: Vocabulary, output_dir: str
) -> FlatExport:
    """Tokenize every row and write one flat file per task to a new directory, without a shuffle.

    Null texts are treated as empty, and rows with a null or duplicate `doc_id` are written like any other. A text whose
    tokens include the separator raises an error, since readers could not distinguish it from two documents.
    """
    spark = documents.sparkSession
    uri = token_files.resolve_new_folder_uri(spark, output_dir)
    layout = FlatFormat.of(vocabulary)
    encode = vocabulary.encoder(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode(batches)
        if (first_batch := next(encoded_batches, None)) is None:
            return
        with token_files.task_file(uri, ".bin") as (path, stream):
            n_written = 0
            for doc_ids, token_ids, _ in chain([first_batch], encoded_batches):
                if np.count_nonzero(token_ids == layout.separator) != len(doc_ids):
                    raise ValueError(
                        f"A text encodes to the separator, id {layout.separator}."
                    )
                n_bytes = stream.write(token_ids.astype(layout.dtype))
                doc_id_list = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
                yield pa.record_batch(
                    {
                        "path": [path],
                        "n_bytes": [n_bytes],
                        "first_ordinal": [n_written],
                        "doc_ids": doc_id_list,
                    }
                )
                n_written += len(doc_ids)

    manifest = select_texts(documents).mapInArrow(
        write_partition,
        "path string, n_bytes long, first_ordinal long, doc_ids array<long>",
    )
    return FlatExport(token_files.commit_manifest(manifest, output_dir), layout)
