"""Test bin completion against exhaustive search, and sequence packing with round-trip checks."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import bin_completion, queries
from postlens.llm.packing import pack_documents
from postlens.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_random_text,
    read_table_rows,
)

NAME = "word_bpe_49k.json"


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count using bitmask DP, minimizing (bin count, last bin load) for each item subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


def expected_pieces(rows, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(NAME, text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces[
                doc_id, piece_index, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
    return pieces


def check_contiguous_sequences(pieces, capacity: int) -> dict:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = [
            0,
            *accumulate(piece.length for piece in sequence_pieces),
        ]
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= capacity
    return sequences


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 60), max_size=10)
    | st.lists(st.integers(10, 32), min_size=8, max_size=11)
)
def test_small_instances_are_packed_optimally(sizes):
    bins = bin_completion.pack_bins(np.array(sizes, np.int64), 60, steps_per_item=1)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(bin_items) <= 60 for bin_items in bins
    )
    assert bin_completion.lower_bound(
        np.bincount(sizes + [0], minlength=61).tolist(), 60
    ) <= len(bins)
    assert len(bins) == optimal_bin_count(sizes, 60)


def test_bin_completion_beats_best_fit_decreasing_on_exact_fit_triplets():
    rng = np.random.default_rng(0)
    first_sizes = rng.integers(380, 490, 400)
    second_sizes = rng.integers(251, 259, 400)
    sizes = np.concatenate(
        [first_sizes, second_sizes, 1000 - first_sizes - second_sizes]
    )
    best_fit_bins = bin_completion.best_fit_decreasing(
        np.bincount(sizes, minlength=1001).tolist(), 1000
    )
    assert (
        len(bin_completion.pack_bins(sizes, 1000, steps_per_item=20))
        <= 412
        < 440
        < len(best_fit_bins)
    )


def test_packing_preserves_edge_case_rows_across_pools(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(9, "the same row")] * 40]
    rows += [(100 + n, make_random_text(n, n)) for n in range(60)]
    docs_df = documents(spark, rows, length="l", piece_key="k", offset="o")
    packing = pack_documents(
        docs_df, Vocabulary.load(NAME, 0), capacity=64, pieces_per_pool=30
    )

    pieces = packing.placed_pieces("ids").collect()
    assert Counter(
        (*piece[:4], zlib.crc32(piece.ids)) for piece in pieces
    ) == expected_pieces(rows, 64)
    assert {
        row.sequence_id: (row.ids, row.doc_ids) for row in packing.sequences().collect()
    } == {
        sequence_id: (
            b"".join(piece.ids for piece in sequence_pieces),
            [piece.doc_id for piece in sequence_pieces],
        )
        for sequence_id, sequence_pieces in check_contiguous_sequences(
            pieces, 64
        ).items()
    }


def test_empty_input_produces_no_pieces(spark):
    assert queries.compute_piece_placements(documents(spark, [])).count() == 0


def test_query_uses_minimum_number_of_sequences(spark, medium_snapshot):
    pieces = queries.best_fit_packing(spark, medium_snapshot).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_snapshot, "documents")
    ]
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(rows, 2048)
    assert len(check_contiguous_sequences(pieces, 2048)) == -(
        -sum(piece.length for piece in pieces) // 2048
    )
