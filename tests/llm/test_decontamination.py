"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic benchmark items."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import queries
from postlens.llm.batches import lengths_to_offsets
from postlens.llm.bm25 import K1, B, Bm25Index
from postlens.llm.decontamination import drop_contaminated, find_leaks
from postlens.llm.words import split_normalized_words, split_on_whitespace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    make_random_text,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def relative_scores(entries: list[list[int]], query_word_sets: list[set[int]]) -> dict:
    doc_freqs = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    scores = {}
    for entry_id, entry in enumerate(entries):
        impacts = {
            word: math.log(
                1 + (len(entries) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            * (tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(entry) / mean_length)))
            for word, tf in Counter(entry).items()
        }
        for query_id, words in enumerate(query_word_sets):
            scores[query_id, entry_id] = sum(
                impacts.get(word, 0) for word in words
            ) / sum(impacts.values())
    return scores


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 1.0])
def test_pruning_keeps_all_entries_above_threshold(threshold, block_entries):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 40)).tolist() for _ in range(150)]
    query_word_sets = [
        set(rng.zipf(1.3, 60).tolist() + entries[n][: n % 45]) for n in range(150)
    ]
    words = np.concatenate(entries).astype(np.uint64)
    index = Bm25Index(
        words,
        lengths_to_offsets([len(entry) for entry in entries]),
        threshold,
        block_entries,
    )
    query_ids, query_words = np.array(
        [(i, word) for i, words in enumerate(query_word_sets) for word in words]
    ).T
    terms = index.terms_of(query_words.astype(np.uint64))

    hits = index.search(query_ids[terms >= 0], terms[terms >= 0])
    expected = {
        pair: score
        for pair, score in relative_scores(entries, query_word_sets).items()
        if score >= threshold - 1e-9
    }
    assert len(hits.scores) == len(expected)
    assert {
        (query, entry): score for query, entry, score in zip(*hits, strict=True)
    } == pytest.approx(expected)


def test_word_hashes_match_iff_normalized_words_match():
    texts = [
        *EDGE_CASE_TEXTS,
        "abcdefgh12345678 12345678abcdefgh ABCDEFGH12345678 abcdefgh1234567 abcdefgh",
        "a a\x00",
    ]
    words = [word for text in texts for word in (text or "").encode().lower().split()]
    hashes = split_on_whitespace(pa.array(texts)).hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
    punctuated_hashes, plain_hashes = np.split(
        split_normalized_words(
            pa.array(["“ÉTÉ”—it’s\u00a0«here»。", "été it s here"])
        ).hashes(),
        2,
    )
    assert np.array_equal(punctuated_hashes, plain_hashes)


@pytest.mark.parametrize("index_bytes", [1 << 20, 6000])
def test_leaks_are_verified_by_question_and_answer_overlap(spark, index_bytes):
    question = make_random_text(1, 30)
    answer = make_random_text(2, 25)
    long_question = make_random_text(3, 400)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, "Zorbik"),
        (3, None, None),
        (4, "so", ""),
    ]
    items += [
        (5, "What is the capital of Vorland?", "Quill"),
        *((n, make_random_text(n, 30), None) for n in range(10, 40)),
    ]
    cases = [
        (f"{make_random_text(50, 20_000)} {question} {answer}", [(1, 1.0, 1.0)]),
        (
            f"{make_random_text(51, 100)} Q: {question.upper().replace(' ', ',\n')}? A: “{answer}”",
            [(1, 1.0, 1.0)],
        ),
        (f"{question} {make_random_text(52, 100)}", [(1, 1.0, 0.0)]),
        (f"{make_random_text(53, 7)} {answer}", [(1, 0.0, 1.0)]),
        (f"{perturb_text(question, 15)} {answer}", [(1, 29 / 30, 1.0)]),
        (
            f"{long_question} Answer: Zorbik. What is the capital of Vorland? It is Quill.",
            [(2, 1, 1), (5, 1, 1)],
        ),
        (make_random_text(12, 30), [(12, 1.0, None)]),
        (" ".join(sorted(f"{question} {answer}".split())), []),
        ("So what is the capital of Elsewhere? Nobody knows.", []),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    rows = [*enumerate(text for text, _ in cases), (None, question), (None, question)]
    docs_df = documents(spark, rows, leaks="l", contaminated="c")
    items = spark.createDataFrame(items, ITEMS_SCHEMA)

    results = find_leaks(docs_df, items, index_bytes=index_bytes).collect()
    rows_with_id = sorted(row for row in results if row.doc_id is not None)
    assert [[(leak[0], *leak[2:]) for leak in row.leaks] for row in rows_with_id] == [
        leaks for _, leaks in cases
    ]
    assert [row.contaminated for row in results if row.doc_id is None] == [True, True]
    clean_rows = drop_contaminated(docs_df, items, index_bytes=index_bytes).collect()
    assert sorted(row[:3] for row in clean_rows) == [
        ("l", "c", row.doc_id) for row in rows_with_id if not row.contaminated
    ]


def test_detects_leaks_regardless_of_item_length(spark):
    question = make_random_text(1, 11)
    answer = make_random_text(2, 12)
    essay = make_random_text(3, 900)
    items_df = spark.createDataFrame(
        [
            (1, question, make_random_text(4, 52)),
            (2, make_random_text(5, 500), answer),
            (3, essay, "no"),
        ],
        ITEMS_SCHEMA,
    )
    cases = [
        (question, [1]),
        (answer, [2]),
        (" ".join(question.split()[:6]), []),
        (" ".join(essay.split()[:12]), []),
    ]
    cases += [(" ".join(essay.split()[:40]), [3])]
    cases += [
        (" ".join(essay.split()[start : start + 64]), [3])
        for start in range(0, 836, 19)
    ]
    texts = [
        f"{make_random_text(100 + n, 7 * n)} {excerpt} {make_random_text(200 + n, 90)}"
        for n, (excerpt, _) in enumerate(cases)
    ]
    results = sorted(find_leaks(documents(spark, texts), items_df).collect())
    assert [[leak.item_id for leak in row.leaks] for row in results] == [
        leaks for _, leaks in cases
    ]


def test_detects_every_13_gram_overlap(spark):
    words = make_random_text(1, 59).split()
    items = [(n, " ".join(words[:30]), " ".join(words[30:])) for n in (1, 2)] + [
        (3, make_random_text(2, 59), None)
    ]
    contaminated_texts = [
        f"{make_random_text(100 + n, 3 * n)} {' '.join(words[n : n + 13])} {make_random_text(200 + n, n % 3 * 70)}"
        for n in range(47)
    ]
    # An n-gram match must not span document or item boundaries.
    clean_texts = [
        " ".join(words[:12]),
        "",
        " ".join(words[12:24]),
        f"{' '.join(words[-7:])} {make_random_text(2, 7)}",
    ]
    results = sorted(
        find_leaks(
            documents(spark, contaminated_texts + clean_texts),
            spark.createDataFrame(items, ITEMS_SCHEMA),
        ).collect()
    )
    assert sum(row.contaminated for row in results) == 47
    assert [[leak.item_id for leak in row.leaks] for row in results] == [
        [1, 2]
    ] * 47 + [[]] * 4
    for start, leak in ((row.doc_id, leak) for row in results for leak in row.leaks):
        n_question_words = min(13, max(0, 30 - start))
        expected_counts = [
            n if n >= 4 else 0 for n in (n_question_words, 13 - n_question_words)
        ]
        assert [30 * leak.question_overlap, 29 * leak.answer_overlap] == pytest.approx(
            expected_counts
        ) and 0 < leak.score < 1


def test_empty_tables(spark):
    items_df = spark.createDataFrame(
        [(1, make_random_text(1, 30), "yes")], ITEMS_SCHEMA
    )
    assert find_leaks(documents(spark, []), items_df).count() == 0
    assert (
        not find_leaks(documents(spark, [make_random_text(1, 30)]), items_df.limit(0))
        .first()
        .contaminated
    )


def test_query_flags_documents_with_benchmark_ngram_overlap(spark, medium_snapshot):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row["text"])
            for row in read_table_rows(medium_snapshot, "benchmark")
        )
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in read_table_rows(medium_snapshot, "documents")
    }
    result_df = queries.benchmark_decontamination(spark, medium_snapshot).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(result_df.collect()) == expected
