"""Detect training documents that are contaminated with benchmark items.

The items are loaded into a broadcast BM25 index, which is queried with every passage of every document. Each
retrieved item is then verified by the word n-gram overlap of its question and answer with the passages. A verbatim
quote may be too small a fraction of its item to be retrieved, so quotes are also looked up by hash.
The corpus is scanned once per index shard and is not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    run_starts,
    sorted_distinct,
    text_slices,
)
from postlens.llm.bm25 import Bm25Index, Hits
from postlens.llm.documents import text_column, select_texts
from postlens.llm.words import WordSpans, hash_ngrams, mix64, split_normalized_words
from postlens.placement import spread
from postlens.sources.scratch import ScratchDirectory

INDEX_BYTES = 8 * 1024 * 1024

# Passages are twice as long as an index entry and overlap by half, so every entry fits entirely within one passage.
_ENTRY_WORDS = 64
_WORDS_PER_BATCH = 1 << 20
_QUOTE_SLOTS = 1 << 21
_LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_LAST_SENTENCE = r"(?s)^(.*[.!?])\s+(\S.*)$"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that an item has leaked into a document.

    A passage must score at least `min_score` times the BM25 self-score of one of the item's index entries. The
    overlap of a part (question or answer) is the fraction of its words covered by n-grams found in those passages,
    where n is `run_words`, or the part's length if shorter. Parts with at least `min_overlap` must together match
    `min_words` words, or every word of a shorter item. Matching `long_quote_words` words is a leak regardless of
    item length, and matching `quote_words` consecutive words is a leak regardless of the passage's score.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10
    long_quote_words: int = _ENTRY_WORDS
    quote_words: int = 13


def split_questions_and_answers(benchmark_df: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer` (the last sentence). A single sentence becomes the `question`."""
    question, answer = (
        F.regexp_extract(text_column(), _LAST_SENTENCE, group) for group in (1, 2)
    )
    question = F.coalesce(F.nullif(question, F.lit("")), text_column())
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` sorted by item ID for each row of `documents_df`.

    `items_df` has `item_id`, `question` and `answer`. Each leak holds the `item_id`, the best passage's `score`, and
    `question_overlap` and `answer_overlap`, which are null for an empty part. Matching ignores case, punctuation and
    whitespace. Null texts are treated as empty, items shorter than `rule.run_words` are too short to leak, and items
    are deduplicated. Documents with a null or duplicate `doc_id` are still searched, and other columns are ignored.
    If the items exceed `index_bytes` in total, the index is sharded and the corpus is scanned once per shard.
    """
    leaks_df = select_texts(documents_df).withColumn(
        "leaks", F.array().cast(_LEAKS_SCHEMA)
    )
    for shard_idx, leaks in enumerate(
        _iter_search_columns(items_df, rule, index_bytes)
    ):
        leaks_df = (
            ScratchDirectory(leaks_df.sparkSession).materialize(leaks_df)
            if shard_idx
            else leaks_df
        )
        leaks_df = leaks_df.withColumn("leaks", F.concat("leaks", leaks))
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array("leaks").alias("leaks"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag as contaminated, preserving all columns."""
    clean_df = spread(documents_df)
    for shard_idx, leaks in enumerate(
        _iter_search_columns(items_df, rule, index_bytes)
    ):
        clean_df = (
            ScratchDirectory(clean_df.sparkSession).materialize(clean_df)
            if shard_idx
            else clean_df
        )
        clean_df = clean_df.filter(F.size(leaks) == 0)
    return clean_df


def _iter_search_columns(
    items_df: DataFrame, rule: LeakRule, index_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per shard of items, listing the shard's leaks into `text`."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("question", "answer")
    ]
    items_df = items_df.select(
        F.col("item_id").cast("long"), F.array(*parts).alias("parts")
    ).distinct()
    n_bytes = items_df.selectExpr(
        "coalesce(sum(16 + octet_length(parts[0]) + octet_length(parts[1])), 0)"
    ).first()[0]
    n_shards = math.ceil(n_bytes / index_bytes)
    for shard_idx in range(n_shards):
        shard = items_df.filter(
            F.pmod(F.xxhash64("item_id", "parts"), F.lit(n_shards)) == shard_idx
        ).toArrow()
        shard = shard.sort_by("item_id")
        words = split_normalized_words(shard["parts"].combine_chunks().flatten())
        if len(words.starts):
            yield _build_search_column(
                items_df, _ItemIndex(shard["item_id"].combine_chunks(), words, rule)
            )


def _build_search_column(items_df: DataFrame, index: "_ItemIndex") -> Column:
    get_index = cache_per_worker(items_df.sparkSession, lambda: index)

    @F.arrow_udf(_LEAKS_SCHEMA)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [get_index().leaks(texts[batch]) for batch in text_slices(texts)]
        )

    # Mark as nondeterministic so Catalyst cannot inline the UDF into a later filter and search every text twice.
    return detect_leaks.asNondeterministic()(text_column())


def _build_index_entries(
    part_offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and starting word offset of each index entry.

    If both parts of an item are long enough to leak on their own, they are indexed separately so that the longer
    one does not dominate the score. Long segments are split into several entries of equal length.
    """
    is_split = np.diff(part_offsets).reshape(-1, 2).min(axis=1) >= min_words
    first_parts = np.flatnonzero(np.column_stack([np.ones_like(is_split), is_split]))
    lengths = np.diff(part_offsets[first_parts], append=part_offsets[-1])
    n_entries = -(-lengths // _ENTRY_WORDS)
    segment = np.repeat(np.arange(len(lengths)), n_entries)
    entry_offsets = (
        concat_ranges(np.zeros_like(lengths), n_entries)
        * lengths[segment]
        // n_entries[segment]
    )
    return first_parts[segment] // 2, part_offsets[first_parts[segment]] + entry_offsets


class _ItemIndex:
    """A search index over benchmark items, each given as its question's words followed by its answer's words."""

    def __init__(self, item_ids: pa.Array, parts: WordSpans, rule: LeakRule):
        self._item_ids = item_ids
        self._rule = rule
        self._part_bounds = parts.bounds
        hashes = parts.hashes()
        self._item_of_entry, starts = _build_index_entries(parts.bounds, rule.min_words)
        self._index = Bm25Index(hashes, np.append(starts, len(hashes)), rule.min_score)

        # Store the length and hash of the n-gram starting at each word. The length is 0 if it would overrun the part.
        part = parts.owners()
        ngram_sizes = np.minimum(np.diff(parts.bounds), rule.run_words)[part]
        self._run_words = np.where(
            np.arange(len(hashes)) + ngram_sizes <= parts.bounds[part + 1],
            ngram_sizes,
            0,
        )
        self._run_lengths = sorted(set(self._run_words.tolist()) - {0})
        self._runs = np.zeros_like(hashes)
        for n in self._run_lengths:
            self._runs[self._run_words == n] = hash_ngrams(hashes, n)[
                np.flatnonzero(self._run_words == n)
            ]

        # Store every quote-length n-gram of each item, sorted by hash, with the entry where it starts.
        positions = np.flatnonzero(
            np.arange(len(hashes)) + rule.quote_words <= parts.bounds[(part | 1) + 1]
        )
        quotes = hash_ngrams(hashes, rule.quote_words)[positions]
        entries = np.searchsorted(starts, positions, "right") - 1
        order = np.lexsort((entries, quotes))
        order = order[run_starts(quotes[order], entries[order])]
        self._quotes = quotes[order]
        self._entry_of_quote = entries[order]
        self._may_be_quote = np.zeros(_QUOTE_SLOTS, bool)
        self._may_be_quote[quotes % _QUOTE_SLOTS] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        words = split_normalized_words(texts)
        hashes = words.hashes()
        n_words = np.diff(words.bounds)
        n_passages = np.maximum(1, (n_words - 1) // _ENTRY_WORDS)
        text_idx = np.repeat(np.arange(len(texts)), n_passages)
        starts = words.bounds[text_idx] + _ENTRY_WORDS * concat_ranges(
            np.zeros_like(n_passages), n_passages
        )
        stops = np.minimum(starts + 2 * _ENTRY_WORDS, words.bounds[text_idx + 1])

        bm25_hits = self._index.search(*self._queries(hashes, starts, stops))
        quote_hits = self._quoted(hashes, starts, stops)
        passages, entries, scores = map(
            np.concatenate, zip(bm25_hits, quote_hits, strict=True)
        )
        order = np.lexsort((self._item_of_entry[entries], text_idx[passages]))
        passages = passages[order]
        items = self._item_of_entry[entries[order]]
        scores = scores[order]
        pair_starts = run_starts(text_idx[passages], items)
        text = text_idx[passages[pair_starts]]
        item = items[pair_starts]
        score = np.maximum.reduceat(scores, pair_starts)

        sizes = np.diff(self._part_bounds).reshape(-1, 2)[item]
        n_shared = np.zeros(sizes.shape)
        offsets = np.append(pair_starts, len(passages))
        for batch in bounded_slices(
            2 * _ENTRY_WORDS * np.diff(offsets) + sizes.sum(axis=1), _WORDS_PER_BATCH
        ):
            batch_passages = passages[offsets[batch.start] : offsets[batch.stop]]
            spans = starts[batch_passages], stops[batch_passages]
            n_shared[batch] = self._shared_words(
                item[batch], np.diff(offsets)[batch], hashes, *spans
            )
        overlaps = n_shared / sizes.clip(min=1)
        n_required = sizes.sum(axis=1).clip(self._rule.run_words, self._rule.min_words)
        has_overlap = (n_shared * (overlaps >= self._rule.min_overlap)).sum(
            axis=1
        ) >= n_required
        has_quote = np.maximum.reduceat(order, pair_starts) >= len(bm25_hits.scores)
        leaked = np.flatnonzero(
            has_overlap
            | has_quote
            | (n_shared.sum(axis=1) >= self._rule.long_quote_words)
        )

        fields = {
            "item_id": self._item_ids.take(item[leaked]),
            "score": pa.array(score[leaked].round(9)),
        }
        for part, name in enumerate(("question_overlap", "answer_overlap")):
            fields[name] = pa.array(
                overlaps[leaked, part], mask=sizes[leaked, part] == 0
            )
        list_offsets = np.searchsorted(text[leaked], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields.values(), fields.keys())
        )

    def _quoted(
        self, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Hits:
        """Return the passages that quote an item verbatim, each with the entry where the quote starts."""
        ngrams = hash_ngrams(hashes, self._rule.quote_words)
        positions = np.flatnonzero(self._may_be_quote[ngrams % _QUOTE_SLOTS])
        passages = np.searchsorted(starts, positions, "right") - 1
        first, last = (
            np.searchsorted(self._quotes, ngrams[positions], side)
            for side in ("left", "right")
        )
        counts = (last - first) * (
            positions + self._rule.quote_words <= stops[passages]
        )
        pairs = sorted_distinct(
            np.repeat(passages, counts) << 32
            | self._entry_of_quote[concat_ranges(first, counts)]
        )
        passages = pairs >> 32
        entries = pairs & 0xFFFFFFFF

        offsets = lengths_to_offsets(stops[passages] - starts[passages])
        queries = self._queries(
            hashes[concat_ranges(starts[passages], np.diff(offsets))],
            offsets[:-1],
            offsets[1:],
        )
        return Hits(passages, entries, self._index.scores(*queries, entries))

    def _queries(
        self, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        terms = self._index.terms_of(hashes)
        in_vocab_idx = np.flatnonzero(terms >= 0)
        first = np.searchsorted(in_vocab_idx, starts)
        last = np.searchsorted(in_vocab_idx, stops)
        passages = np.repeat(np.arange(len(starts)), last - first)
        return passages, terms[in_vocab_idx][concat_ranges(first, last - first)]

    def _shared_words(
        self,
        items: np.ndarray,
        n_passages: np.ndarray,
        hashes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Count the question and answer words of each candidate item that are covered by n-grams in its passages."""
        salts = mix64(np.arange(len(items), dtype=np.uint64))
        passage = np.repeat(np.arange(len(starts)), stops - starts)
        words = hashes[concat_ranges(starts, stops - starts)]
        word_salts = np.repeat(salts, n_passages)[passage]
        salted = []
        for n in self._run_lengths:
            ngrams = hash_ngrams(words, n)
            salted.append(
                (ngrams + word_salts[: len(ngrams)])[
                    passage[: len(ngrams)] == passage[n - 1 :]
                ]
            )

        parts = (2 * items[:, None] + [0, 1]).ravel()
        sizes = self._part_bounds[parts + 1] - self._part_bounds[parts]
        positions = concat_ranges(self._part_bounds[parts], sizes)
        part = np.repeat(np.arange(len(parts)), sizes)
        is_present = np.asarray(
            pc.is_in(
                self._runs[positions] + salts[part // 2],
                pa.array(np.concatenate(salted)),
            )
        )
        word_idx = np.arange(len(positions))
        is_covered = (
            np.maximum.accumulate(word_idx + self._run_words[positions] * is_present)
            > word_idx
        )
        return np.bincount(part, is_covered, len(parts)).reshape(-1, 2)
