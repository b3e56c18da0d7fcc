"""Near-duplicate document detection using SimHash (Charikar, 2002).

Fingerprints are computed in one scan with no shuffle. Documents with the same fingerprint are collapsed into one node
before the search, so a group of duplicates of any size costs no more than a single document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.llm.batches import lengths_to_offsets, concat_ranges, text_slices
from postlens.llm.components import connected_components
from postlens.llm.documents import deduplicate_by_key, select_texts
from postlens.llm.gray_index import FINGERPRINTS_PER_PAGE, find_near_duplicate_edges
from postlens.llm.words import split_on_whitespace
from postlens.placement import broadcast_if_small, skew_join
from postlens.sources.scratch import ScratchDirectory

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the `doc_id` and 64-bit SimHash fingerprint (`bits`) of each row.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Shingles are ASCII-lowercased word
    n-grams joined by spaces, including duplicates. A text with fewer than `shingle_words` words is a single shingle,
    and a text that is null or has no words gets fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _majority_vote_bits(*_hash_shingles(texts[rows], shingle_words))
                for rows in text_slices(texts)
            ]
        )

    return select_texts(documents).select("doc_id", fingerprint("text").alias("bits"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_page: int = FINGERPRINTS_PER_PAGE,
) -> DataFrame:
    """Return each `doc_id` with its hex `fingerprint`, `component_id`, and a `kept` flag marking the group's representative.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id` is the smallest
    `doc_id` in the connected component. Null and empty texts have fingerprint 0 and are linked like any other. Rows
    are deduplicated by `doc_id`, keeping the greatest text. A row with a null `doc_id` is never linked, has a null
    component and is kept. Other columns are ignored.
    """
    return _build_groups(
        deduplicate_by_key(documents, "doc_id", "text"),
        shingle_words,
        max_distance,
        fingerprints_per_page,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with all their columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicates = (
        _build_groups(documents, shingle_words, max_distance, FINGERPRINTS_PER_PAGE)
        .filter("NOT kept")
        .select("doc_id")
    )
    duplicates = ScratchDirectory(documents.sparkSession).materialize(duplicates)
    return documents.join(
        broadcast_if_small(duplicates),
        documents["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _build_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    fingerprints_per_page: int,
) -> DataFrame:
    scratch = ScratchDirectory(documents.sparkSession)
    fingerprints = scratch.materialize(compute_fingerprints(documents, shingle_words))
    rows_with_id = fingerprints.filter("doc_id IS NOT NULL")
    nodes = scratch.materialize(
        rows_with_id.groupBy("bits").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance, scratch, fingerprints_per_page),
        scratch,
    )
    components = nodes.join(roots, "node", "left")
    components = components.select(
        "bits", "n", F.coalesce("root", "node").alias("component_id")
    )
    members = skew_join(rows_with_id, components, "bits", "n")
    return members.unionByName(
        fingerprints.filter("doc_id IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the number of shingles per text."""
    words = split_on_whitespace(texts)
    padded_lengths = words.stops - words.starts + 1
    n_words = np.diff(words.bounds)
    normalized = words.folded().take(
        concat_ranges(words.starts, padded_lengths), mode="clip"
    )
    offsets = lengths_to_offsets(padded_lengths)
    normalized[offsets[1:] - 1] = ord(" ")

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word_indices = concat_ranges(words.bounds[:-1], n_shingles)
    stops = (
        offsets[
            first_word_indices
            + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )
    buffer = normalized.tobytes()
    spans = zip(offsets[first_word_indices].tolist(), stops.tolist(), strict=True)
    return (
        np.array(
            [xxh64_intdigest(buffer[start:stop], _HASH_SEED) for start, stop in spans],
            np.uint64,
        ),
        n_shingles,
    )


def _majority_vote_bits(hashes: np.ndarray, n_hashes: np.ndarray) -> pa.Array:
    nonempty_rows = np.flatnonzero(n_hashes)
    starts = lengths_to_offsets(n_hashes)[nonempty_rows]
    bits = np.zeros(len(n_hashes), np.uint64)
    for bit in range(64):
        bits[nonempty_rows] |= (
            2 * np.add.reduceat(hashes >> bit & 1, starts) > n_hashes[nonempty_rows]
        ).astype(np.uint64) << bit
    return pa.array(bits.view(np.int64))
