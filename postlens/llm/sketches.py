"""Bigram sketches of the context around a match, used to prune candidate passages without joining the two texts.

Each word bigram is hashed to one byte, and a sketch is a bitset of the hashes in an excerpt. Equal bigrams have equal
hashes, so a sketch may overestimate the overlap between two excerpts but never underestimates it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from postlens.llm.batches import lengths_to_offsets, text_batches
from postlens.llm.packs import PACK_SCHEMA, assign_buckets
from postlens.llm.words import split_on_whitespace

SKETCH_BYTES = 32

_ID_BYTES = 8
_EXCERPTS_PER_BATCH = 1024


def pair_marks(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Return one pack per text, bucketed by `doc_id`, holding the ID and the hash of the bigram starting at each word."""

    def hash_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = split_on_whitespace(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            word_hashes = words.hashes()
            bigram_hashes = (
                word_hashes.astype(np.uint8)
                ^ np.roll((word_hashes >> 8).astype(np.uint8), -1)
            ).tobytes()
            doc_spans = zip(doc_ids, words.bounds[:-1], words.bounds[1:], strict=True)
            packs = [
                doc_id.tobytes() + bigram_hashes[start:stop]
                for doc_id, start, stop in doc_spans
            ]
            yield pa.record_batch(
                {
                    "bucket": assign_buckets(doc_ids, n_buckets),
                    "pack": pa.array(packs, pa.binary()),
                }
            )

    return texts.mapInArrow(hash_bigrams, PACK_SCHEMA)


class BigramSketches:
    """Builds and scores sketches over the concatenated `pair_marks` output of one bucket.

    The excerpt at a position covers `width` bigrams, starting `margin` bigrams before that position.
    """

    def __init__(self, packs: list[bytes], margin: int, width: int):
        doc_ids = np.frombuffer(b"".join(pack[:_ID_BYTES] for pack in packs), np.int64)
        order = np.argsort(doc_ids)
        bigram_hashes = [packs[index][_ID_BYTES:] for index in order]
        self._doc_ids = doc_ids[order]
        self._bounds = lengths_to_offsets(
            np.array([len(hashes) for hashes in bigram_hashes], np.int64)
        )
        padded = np.frombuffer(
            b"".join([bytes(margin), *bigram_hashes, bytes(width)]), np.uint8
        )
        self._excerpts = sliding_window_view(padded, width)

    def positions(self, doc_ids: np.ndarray, word_positions: np.ndarray) -> np.ndarray:
        """Convert per-document word positions to bucket-wide positions, which increase by `doc_id` and then by word."""
        return self._bounds[np.searchsorted(self._doc_ids, doc_ids)] + word_positions

    def sketches(self, positions: np.ndarray) -> np.ndarray:
        """Return the sketch of the excerpt at each position."""
        sketches = np.empty((len(positions), SKETCH_BYTES), np.uint8)
        for rows, bit_indices in self._bit_numbers(positions):
            bits = np.zeros(len(bit_indices) * 8 * SKETCH_BYTES, bool)
            bits[bit_indices.ravel()] = True
            sketches[rows] = np.packbits(bits).reshape(-1, SKETCH_BYTES)
        return sketches

    def surplus(
        self,
        positions: np.ndarray,
        sketches: np.ndarray,
        min_bigrams: int,
        min_hit_ratio: float,
    ) -> np.ndarray:
        """Return each excerpt's maximum `hits - min_hit_ratio * length` over spans of at least `min_bigrams` bigrams.

        A hit is a bigram whose hash is in the corresponding sketch.
        """
        max_scores = np.empty(len(positions))
        for rows, bit_indices in self._bit_numbers(positions):
            hits = np.unpackbits(sketches[rows]).take(bit_indices.T)
            prefix_sums = np.zeros((len(hits) + 1, len(bit_indices)))
            np.cumsum(hits - min_hit_ratio, axis=0, out=prefix_sums[1:])
            max_scores[rows] = (
                prefix_sums[min_bigrams:]
                - np.minimum.accumulate(prefix_sums[:-min_bigrams])
            ).max(axis=0)
        return max_scores

    def _bit_numbers(self, positions: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """For each batch of excerpts, yield its row slice and the bit indices of its hashes in the concatenated sketches."""
        for start in range(0, len(positions), _EXCERPTS_PER_BATCH):
            bigram_hashes = self._excerpts[
                positions[rows := slice(start, start + _EXCERPTS_PER_BATCH)]
            ]
            yield rows, bigram_hashes + 8 * SKETCH_BYTES * np.arange(
                len(bigram_hashes)
            )[:, None]
