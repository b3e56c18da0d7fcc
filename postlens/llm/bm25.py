"""A BM25 inverted index that evaluates batches of queries with block-max WAND (Ding and Suel, 2011).

Blocks are fixed ranges of entries shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2013). A query skips any
block where the block maxima of its terms sum to less than the threshold. In the remaining blocks, WAND advances the
term cursors from pivot to pivot and scores only entries that can reach it. Each step is vectorized across queries.

Scores are normalized: an entry's BM25 score for the query is divided by its self-score, the score it gets with
itself as the query. A single threshold therefore works for both long and short entries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sorted_distinct,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4

_CELLS_PER_BATCH = 1 << 20
_COMMON_TERMS = 128
_ROUNDING, _SINGLE_ROUNDING = 1e-9, 1e-4


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class Bm25Index:
    """An index over entries given as sequences of word hashes, with one score `threshold` for all queries."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        threshold: float,
        block_entries: int = BLOCK_ENTRIES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold is a share of an entry's own score.")
        self._threshold = threshold - _ROUNDING
        self._block_entries = block_entries
        self._n_blocks = -(-(len(offsets) - 1) // block_entries)
        self._stride = self._n_blocks * block_entries
        self._vocabulary = pa.array(sorted_distinct(words))

        # Encode each posting as `term * stride + entry`, so that one sorted array holds all posting lists.
        lengths = np.diff(offsets)
        occurrences = np.sort(
            self.terms_of(words) * self._stride
            + np.repeat(np.arange(len(lengths)), lengths)
        )
        starts = run_starts(occurrences)
        self._postings = occurrences[starts]
        tf = np.diff(starts, append=len(occurrences))
        terms, entries = np.divmod(self._postings, self._stride)
        doc_freqs = np.bincount(terms)
        idf = np.log(1 + (len(lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        impacts = (
            idf[terms]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * lengths[entries] / lengths.mean()))
        )
        self._impacts = impacts / np.bincount(entries, impacts)[entries]

        # A run holds the postings of one term in one block.
        self._run_bounds = np.append(
            run_starts(self._postings // block_entries), len(self._postings)
        )
        self._runs = self._postings[self._run_bounds[:-1]] // block_entries
        self._maxima = np.maximum.reduceat(self._impacts, self._run_bounds[:-1])

        # The most frequent terms occur in most blocks, so their block maxima are dense. Other terms use sparse lists.
        terms, blocks = np.divmod(self._runs, self._n_blocks)
        self._rank = np.argsort(np.argsort(-doc_freqs, kind="stable"))
        is_common = self._rank[terms] < _COMMON_TERMS
        self._common_maxima = np.zeros((_COMMON_TERMS, self._n_blocks), np.float32)
        self._common_maxima[self._rank[terms[is_common]], blocks[is_common]] = (
            self._maxima[is_common]
        )
        self._listed_blocks, self._listed_maxima = blocks[~is_common], self._maxima[
            ~is_common
        ].astype(np.float32)
        self._listed_bounds = lengths_to_offsets(
            np.bincount(terms[~is_common], minlength=len(doc_freqs))
        )

    def terms_of(self, words: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(words, value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Hits:
        """Return the entries that reach the threshold for each query. Query `queries[i]` contains term `terms[i]`."""
        pairs = sorted_distinct(queries << 32 | terms)
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        offsets = np.searchsorted(queries, np.arange(queries.max(initial=0) + 2))
        results = [Hits(queries[:0], queries[:0], np.zeros(0))]
        for query, block in self._live_blocks(offsets, terms):
            n_terms = offsets[query + 1] - offsets[query]
            for batch in bounded_slices(n_terms, _CELLS_PER_BATCH):
                scan = np.repeat(np.arange(batch.start, batch.stop), n_terms[batch])
                run_keys = (
                    terms[concat_ranges(offsets[query[batch]], n_terms[batch])]
                    * self._n_blocks
                    + block[scan]
                )
                run = np.searchsorted(self._runs, run_keys).clip(
                    max=len(self._runs) - 1
                )
                exists = self._runs[run] == run_keys
                results += [
                    hits._replace(queries=query[hits.queries])
                    for hits in self._wand(scan[exists], run[exists])
                ]
        return Hits(*map(np.concatenate, zip(*results, strict=True)))

    def scores(
        self, queries: np.ndarray, terms: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return the score of `entries[q]` for each query `q`, ignoring the threshold."""
        pairs = sorted_distinct(queries << 32 | terms)
        keys = (pairs & 0xFFFFFFFF) * self._stride + entries[pairs >> 32]
        positions = np.searchsorted(self._postings, keys).clip(
            max=len(self._postings) - 1
        )
        return np.bincount(
            pairs >> 32,
            self._impacts[positions] * (self._postings[positions] == keys),
            len(entries),
        )

    def _live_blocks(
        self, offsets: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, block) pairs whose summed block maxima reach the threshold."""
        sparse_starts = self._listed_bounds[terms]
        n_sparse = self._listed_bounds[terms + 1] - sparse_starts
        n_sparse_per_query = np.diff(lengths_to_offsets(n_sparse)[offsets])
        for batch in bounded_slices(
            n_sparse_per_query + self._n_blocks, _CELLS_PER_BATCH
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            n_queries = batch.stop - batch.start
            query = np.repeat(
                np.arange(n_queries), np.diff(offsets[batch.start : batch.stop + 1])
            )
            has_common = np.zeros((n_queries, _COMMON_TERMS + 1), np.float32)
            has_common[
                query, np.minimum(self._rank[terms[term_slice]], _COMMON_TERMS)
            ] = 1
            max_scores = (has_common[:, :-1] @ self._common_maxima).ravel()
            sparse_idx = concat_ranges(sparse_starts[term_slice], n_sparse[term_slice])
            cells = (
                np.repeat(query * self._n_blocks, n_sparse[term_slice])
                + self._listed_blocks[sparse_idx]
            )
            np.add.at(max_scores, cells, self._listed_maxima[sparse_idx])
            query, block = np.divmod(
                np.flatnonzero(max_scores >= self._threshold - _SINGLE_ROUNDING),
                self._n_blocks,
            )
            yield query + batch.start, block

    def _wand(self, scan: np.ndarray, run: np.ndarray) -> Iterator[Hits]:
        """Run WAND on a batch of scans, one per (query, block) pair. Each element is a cursor over one posting run."""
        cursor = self._run_bounds[run]
        while len(cursor):
            entry = self._postings[cursor] % self._stride
            order = np.argsort(scan * self._stride + entry, kind="stable")
            scan = scan[order]
            run = run[order]
            cursor = cursor[order]
            entry = entry[order]
            scan_starts = run_starts(scan)

            # The pivot is the first entry where the cumulative upper bound of the cursors reaches the threshold.
            could_reach = (
                _segmented_cumsum(self._maxima[run], scan_starts)
                >= self._threshold - _ROUNDING
            )
            pivots = np.minimum.reduceat(
                np.where(could_reach, entry, self._stride), scan_starts
            )
            is_aligned = entry[scan_starts] == pivots
            n_cursors = np.diff(scan_starts, append=len(cursor))
            scored = np.flatnonzero(
                entry == np.repeat(np.where(is_aligned, pivots, -1), n_cursors)
            )
            scored_starts = run_starts(scan[scored])
            scores = np.add.reduceat(self._impacts[cursor[scored]], scored_starts)
            is_hit = scores >= self._threshold
            yield Hits(
                scan[scored[scored_starts[is_hit]]],
                entry[scored[scored_starts[is_hit]]],
                scores[is_hit],
            )

            # Advance cursors to the pivot, or past it once it is scored. A scan ends when it has no pivot.
            skips = np.repeat(pivots + is_aligned, n_cursors) - entry
            advancing = np.flatnonzero((skips > 0) & (skips < self._block_entries))
            cursor[advancing] = np.searchsorted(
                self._postings, self._postings[cursor[advancing]] + skips[advancing]
            )
            is_active = (skips < self._block_entries) & (
                cursor < self._run_bounds[run + 1]
            )
            scan = scan[is_active]
            run = run[is_active]
            cursor = cursor[is_active]


def _segmented_cumsum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at each index in `starts`."""
    sums = np.cumsum(values)
    return sums - np.repeat(
        sums[starts] - values[starts], np.diff(starts, append=len(values))
    )
