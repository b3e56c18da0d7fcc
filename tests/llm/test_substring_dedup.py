"""Test chaining and alignment against quadratic references, and passage removal against an n-gram index."""

import os
import random
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import chaining, queries, substring_dedup
from postlens.llm.chaining import (
    GAP_COST,
    Match,
    align_chain,
    find_best_chains,
    edit_distance,
)
from postlens.llm.packs import (
    assign_buckets,
    pack_by_bucket,
    build_records,
    unpack_records,
)
from postlens.llm.seeds import compute_minimizers, filter_shared_seeds
from postlens.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    make_random_text,
    read_table_rows,
)

SMALL_VOCAB_SEQUENCES = st.lists(st.integers(0, 3), max_size=40)
SEED_DTYPE = np.dtype([("seed", "<i8"), ("doc_id", "<i8")])
MATCHES = st.builds(Match, st.integers(0, 200), st.integers(0, 200), st.integers(5, 30))


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def replace_words(text: str, positions, prefix: str = "new") -> str:
    """Replace the words at `positions` with synthetic placeholders."""
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def gaps_between_matches(before: Match, after: Match) -> tuple[int, int]:
    return (
        after.start - before.start - before.length,
        after.source_start - before.source_start - before.length,
    )


@given(SMALL_VOCAB_SEQUENCES, SMALL_VOCAB_SEQUENCES)
def test_bit_parallel_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)


@given(SMALL_VOCAB_SEQUENCES, SMALL_VOCAB_SEQUENCES)
def test_multiset_intersection_size_matches_counter(left, right):
    assert (
        chaining.multiset_intersection_size(left, right)
        == (Counter(left) & Counter(right)).total()
    )


@settings(max_examples=300)
@given(st.lists(MATCHES, min_size=1, max_size=25))
def test_first_chain_has_optimal_score(matches):
    scores = {}
    for match in sorted(matches):
        gains = [
            score - GAP_COST * sum(gaps_between_matches(m, match))
            for m, score in scores.items()
            if min(gaps_between_matches(m, match)) >= -4
        ]
        scores[match] = match.length + max([0, *gains])
    chains = list(find_best_chains(matches, max_overlap=4))
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    assert all(
        min(gaps_between_matches(*pair)) >= -4
        for chain in chains
        for pair in pairwise(chain)
    )
    total_gap = sum(sum(gaps_between_matches(*pair)) for pair in pairwise(chains[0]))
    assert sum(
        match.length for match in chains[0]
    ) - GAP_COST * total_gap == pytest.approx(max(scores.values()))


@pytest.mark.parametrize("seed", range(40))
def test_alignments_never_undercount_edits(seed):
    rng = random.Random(seed)
    source = rng.choices(range(12), k=120)
    text = [
        new_word
        for word in source
        for new_word in rng.choices([[word], [], [99], [word, 98]], [30, 1, 2, 1])[0]
    ]
    matches = [
        Match(i, j, 4)
        for i in range(len(text) - 3)
        for j in range(117)
        if text[i : i + 4] == source[j : j + 4]
    ]
    alignments = list(
        align_chain(
            text,
            source,
            next(find_best_chains(matches, max_overlap=3)),
            min_identity=0.8,
        )
    )
    assert sum(alignment.stop - alignment.start for alignment in alignments) > 60
    for alignment in alignments:
        assert (
            levenshtein(
                text[alignment.start : alignment.stop],
                source[alignment.source_start : alignment.source_stop],
            )
            <= alignment.edits
        )
        assert alignment.identity >= 0.8 - 1e-9


@settings(max_examples=300)
@given(
    SMALL_VOCAB_SEQUENCES,
    SMALL_VOCAB_SEQUENCES,
    SMALL_VOCAB_SEQUENCES,
    SMALL_VOCAB_SEQUENCES,
)
def test_extended_alignment_meets_identity_and_length_thresholds(
    prefix, suffix, source_prefix, source_suffix
):
    text = [*prefix, *range(10, 40), *suffix]
    source = [*source_prefix, *range(10, 40), *source_suffix]
    for alignment in align_chain(
        text, source, [Match(len(prefix), len(source_prefix), 30)], 0.8, min_words=50
    ):
        assert (
            levenshtein(
                text[alignment.start : alignment.stop],
                source[alignment.source_start : alignment.source_stop],
            )
            <= alignment.edits
        )
        assert (
            alignment.identity >= 0.8
            and len(text[alignment.start : alignment.stop]) >= 50
        )


def test_chain_splits_at_large_gap_without_aligning_it():
    source = list(range(600_000))
    text = [*source[:100], *range(-599_800, 0), *source[-100:]]
    alignments = align_chain(
        text, source, [Match(10, 10, 50), Match(599_920, 599_920, 50)], min_identity=0.8
    )
    assert [
        (alignment.start, alignment.stop, alignment.edits) for alignment in alignments
    ] == [(0, 100, 0), (599_900, 600_000, 0)]


@given(
    SMALL_VOCAB_SEQUENCES,
    SMALL_VOCAB_SEQUENCES,
    st.lists(st.integers(0, 3), min_size=16, max_size=16),
)
def test_texts_that_share_a_window_share_a_seed(prefix, suffix, shared):
    texts = [
        " ".join(map(str, words)) for words in (prefix + shared, [], shared + suffix)
    ]
    seeds = compute_minimizers(
        pa.record_batch({"doc_id": [0, 1, 2], "text": texts}), seed_words=5, window=12
    ).to_pylist()
    assert {row["seed"] for row in seeds if row["doc_id"] == 0} & {
        row["seed"] for row in seeds if row["doc_id"] == 2
    }


def test_removes_only_repeated_passages_from_later_documents(spark):
    passage = make_random_text(1, 200)
    fifty_words = make_random_text(2, 50)
    forty_nine_words = make_random_text(3, 49)
    composite = make_random_text(4, 60)
    # Each 5-gram of the composite text first occurs in a separate document, so its seeds form no chain.
    ngrams = [" ".join(composite.split()[start : start + 5]) for start in range(56)]
    unchanged = [
        *EDGE_CASE_TEXTS,
        *ngrams,
        f"a {passage} b {fifty_words} c {forty_nine_words} d {composite} e",
    ]
    unchanged += [
        f"f {forty_nine_words} g",
        f"{make_random_text(5, 80)} {make_random_text(5, 80)}",
        " ".join(reversed(passage.split())),
    ]
    cases = [
        *((text, text) for text in unchanged),
        (f" héad  {passage.upper()}\ttail\n", " héad tail\n"),
        (f"one line\n{fifty_words} another", "one line\nanother"),
        (
            f"{make_random_text(6, 30_000)} {perturb_text(passage, 14)} end",
            f"{make_random_text(6, 30_000)} end",
        ),
        (f"{fifty_words} between {passage}", "between"),
        (f"h {composite} i", "h i"),
        ("again " * 700, ""),
        *[(passage, "")] * 60,
    ]
    rows = [
        *enumerate(text for text, _ in cases),
        (None, passage),
        (500, "j " + fifty_words),
        (500, "j " + fifty_words),
    ]
    actual = remove_repeated_passages(
        documents(spark, rows, passages="p", document="d", cut="c")
    ).collect()
    expected = [
        *enumerate(expected_text for _, expected_text in cases),
        (None, passage),
        (500, "j"),
    ]
    assert Counter((row.document.doc_id, row.text) for row in actual) == Counter(
        expected
    )
    for row in actual:
        assert row.document[:3] == ("p", "d", "c")
        assert row.n_removed_words == len((row.document.text or "").split()) - len(
            (row.text or "").split()
        )


def test_finds_passages_down_to_min_identity(spark):
    rng = random.Random(0)
    cases = [
        (f"{n} of 60", rng.sample(range(60), n)) for n in (6, 9, 12) for _ in range(200)
    ]
    cases += [("every fifth", range(start, 60, 5)) for start in range(5)]
    cases += [("every fourth", range(start, 60, 4)) for start in range(4)]
    texts = [
        text
        for n, (_, positions) in enumerate(cases)
        for text in (
            make_random_text(n, 60),
            replace_words(make_random_text(n, 60), positions),
        )
    ]

    def has_passage(replaced_positions) -> bool:
        matching = [pos for pos in range(60) if pos not in replaced_positions]
        spans = [
            (last + 1 - first, j + 1 - i)
            for i, first in enumerate(matching)
            for j, last in enumerate(matching)
        ]
        return any(
            n_words >= 50 and 5 * n_matching >= 4 * n_words
            for n_words, n_matching in spans
        )

    expected = {
        2 * n + 1 for n, (_, positions) in enumerate(cases) if has_passage(positions)
    }
    actual = {
        row.document.doc_id
        for row in remove_repeated_passages(documents(spark, texts)).collect()
        if row.passages
    }
    assert Counter(cases[n // 2][0] for n in actual) == Counter(
        cases[n // 2][0] for n in expected
    )
    assert actual == expected


def test_aligns_from_single_shared_seed(spark):
    passage = make_random_text(1, 60)
    # Every seed except the one at word 28 occurs in an earlier document, and edits leave no intact seed at the copy's ends.
    halves = [" ".join(passage.split()[:31]), " ".join(passage.split()[29:])]
    texts = [*halves, passage, replace_words(passage, [3, 7, 52, 56])]
    actual = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert [row.text for row in actual] == [*halves, passage, ""]


def test_earlier_partial_matches_do_not_mask_passage_source(spark):
    def extract_spans(text: str, starts, n_words: int) -> list[str]:
        return [" ".join(text.split()[start : start + n_words]) for start in starts]

    text_a = make_random_text(1, 60)
    text_b = make_random_text(2, 60)
    text_c = make_random_text(3, 300)
    text_d = make_random_text(4, 60)
    middle_replaced = [
        replace_words(text_d, range(20, 40), f"other{n}x") for n in range(30)
    ]
    cases = [
        (extract_spans(text_a, [0], 45), text_a, [replace_words(text_a, [30])]),
        (
            extract_spans(text_b, [0, 15], 45) * 20,
            text_b,
            [replace_words(text_b, [2, 20 + n, 57]) for n in range(20)],
        ),
        (extract_spans(text_c, range(296), 5), text_c, [perturb_text(text_c, 14)]),
        (
            middle_replaced + extract_spans(text_d, [10], 40),
            text_d,
            [replace_words(text_d, [3, 7, 30, 52, 56])],
        ),
    ]
    texts = [
        text
        for partial_matches, source, copies in cases
        for text in (*partial_matches, source, *copies)
    ]
    expected = [
        text
        for partial_matches, source, copies in cases
        for text in (*partial_matches, source, *[""] * len(copies))
    ]
    actual = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert sum(bool(row.passages) for row in actual) == 23
    assert [row.text for row in actual] == expected


def test_query_removes_all_exact_repeats_and_only_aligned_passages(
    spark, medium_snapshot
):
    words_by_doc = {
        row["doc_id"]: row["text"].encode().lower().split()
        for row in read_table_rows(medium_snapshot, "documents")
    }
    actual = sorted(queries.substring_dedup(spark, medium_snapshot).collect())
    assert [row.doc_id for row in actual] == sorted(words_by_doc) and sum(
        row.has_repeats for row in actual
    ) > 50
    first_doc_by_ngram = {}
    for row in actual:
        words = words_by_doc[row.doc_id]
        removed_positions = {
            pos
            for passage in row.passages
            for pos in range(passage.start, passage.stop)
        }
        assert row.text.encode().lower().split() == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[start : start + 50])), row.doc_id
                )
                != row.doc_id
            ):
                assert removed_positions.issuperset(range(start, start + 50))
        for start, stop, source_id, source_start, identity in row.passages:
            assert (
                source_id < row.doc_id and stop - start >= 50 and identity >= 0.8 - 1e-9
            )
            source_words = set(
                words_by_doc[source_id][
                    max(0, source_start - stop + start) : source_start
                    + 2 * (stop - start)
                ]
            )
            assert sum(word in source_words for word in words[start:stop]) >= 0.75 * (
                stop - start
            )


def test_skips_page_fetch_for_coincidental_phrase_matches(spark, monkeypatch):
    phrases = [make_random_text(n, 4) for n in range(200)]
    passage = make_random_text(1000, 60)
    texts = [
        f"{make_random_text(2000 + n, 70)} {phrase} {make_random_text(3000 + n, 70)}"
        for n, phrase in enumerate(phrases * 2)
    ]
    fetch_counts = []
    original_with_pages = substring_dedup._with_pages

    def spy_with_pages(plans_df, *args):
        fetch_counts.append(plans_df.filter("size(wanted) > 0").count())
        return original_with_pages(plans_df, *args)

    monkeypatch.setattr(substring_dedup, "_with_pages", spy_with_pages)
    actual = find_repeated_passages(
        documents(spark, [*texts, passage, replace_words(passage, range(4, 55, 5))])
    ).collect()
    assert [(row.doc_id, row.source_id) for row in actual] == [(401, 400)]
    assert 0 < fetch_counts[0] <= 20


def test_prunes_long_ngrams_before_join_when_all_short_seeds_collide(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdef", k=100)) for _ in range(150)]
    joined_doc_ids = []
    original_anchors = substring_dedup.anchors

    def spy_anchors(seeds_df, scratch):
        joined_doc_ids.extend(row.doc_id for row in seeds_df.collect())
        return original_anchors(seeds_df, scratch)

    monkeypatch.setattr(substring_dedup, "anchors", spy_anchors)
    copies = [
        " ".join(texts[99 + start].split()[start : start + 50]) for start in range(51)
    ]
    actual = find_repeated_passages(documents(spark, [*texts, *copies])).collect()
    assert sorted(actual) == [
        (150 + start, 0, 50, 99 + start, start, 1.0) for start in range(51)
    ]
    assert min(joined_doc_ids) == 99 and len(joined_doc_ids) < 51 * 40


def test_search_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[str]:
        names = (
            name
            for local_dir in local_dirs
            for _, _, names in os.walk(local_dir)
            for name in names
        )
        return {name for name in names if name.startswith("shuffle_")}

    docs_df = documents(spark, [make_random_text(1, 90)] * 3)
    conf_before = spark.conf.getAll
    files_before = list_shuffle_files()
    passages_df = substring_dedup._find_passages(docs_df, substring_dedup.PassageRule())
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert len(passages_df.collect()) == 2 and spark.conf.getAll == conf_before


def test_search_sends_texts_to_python_in_small_arrow_batches(spark, monkeypatch):
    batch_sizes = []
    original_pair_marks = substring_dedup.pair_marks

    def measure_batches(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    def spy_pair_marks(texts_df, n_buckets):
        batch_sizes.extend(
            row.n_bytes
            for row in texts_df.mapInArrow(measure_batches, "n_bytes long").collect()
        )
        return original_pair_marks(texts_df, n_buckets)

    monkeypatch.setattr(substring_dedup, "pair_marks", spy_pair_marks)
    texts = [f"{n}{'x' * 20_000}" for n in range(600)]
    actual = find_repeated_passages(
        documents(spark, [*texts, make_random_text(1, 60), make_random_text(1, 60)])
    ).collect()
    assert actual == [(601, 0, 60, 600, 0, 1.0)]
    assert sum(batch_sizes) > 12_000_000 and max(batch_sizes) < 1 << 20


def test_pack_by_bucket_yields_small_batches():
    records = build_records(SEED_DTYPE, np.arange(1_000_000) // 3, np.arange(1_000_000))
    batches = list(pack_by_bucket(np.array_split(records, 10), "seed", 100))
    assert max(batch.nbytes for batch in batches) < 1 << 20
    packs = [
        (row["bucket"], unpack_records([row["pack"]], SEED_DTYPE))
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert all(
        (assign_buckets(unpacked["seed"], 100) == bucket).all()
        for bucket, unpacked in packs
    )
    all_records = np.concatenate([unpacked for _, unpacked in packs])
    assert np.array_equal(all_records[np.argsort(all_records["doc_id"])], records)


@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(0, 2)), max_size=30))
def test_filter_keeps_seeds_shared_across_documents(rows):
    actual = filter_shared_seeds(np.array(rows, SEED_DTYPE))
    assert sorted(actual.tolist()) == sorted(
        a for a in rows if any(a[0] == b[0] and a[1] != b[1] for b in rows)
    )
    assert actual["seed"].tolist() == sorted(actual["seed"])


def test_repeated_word_run_is_not_realigned_at_every_position(monkeypatch):
    codes_by_doc = {1: [*range(100, 160), *[7] * 35, *range(200, 260)], 2: [7] * 600}
    pages = [
        {
            "owner": doc_id,
            "page": page,
            "codes": np.array(codes[64 * page : 64 * page + 64], "<u4").tobytes(),
        }
        for doc_id, codes in codes_by_doc.items()
        for page in range(12)
    ]
    chains = [
        {"source_id": 1, "rank": start, "matches": [[start, 60, 4]]}
        for start in range(597)
    ]
    calls, original_completed = [], chaining.completed
    monkeypatch.setattr(
        chaining,
        "completed",
        lambda *args: calls.append(args[2]) or original_completed(*args),
    )
    plan = {"doc_id": 2, "pages": pages, "chains": chains, "regions": []}
    assert (
        substring_dedup._align_document(plan, substring_dedup.PassageRule())["passages"]
        == []
    )
    assert len(calls) <= 100
