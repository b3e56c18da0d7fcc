"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from postlens.llm import queries
from postlens.llm.components import connected_components
from postlens.llm.gray_index import PageIndex, find_near_duplicate_edges
from postlens.llm.simhash import drop_near_duplicates, group_near_duplicates
from postlens.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    reference_connected_components,
    read_table_rows,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def components(ids: list[int], fingerprints: list[int], max_distance: int = 3) -> dict:
    ids = np.array(ids)
    fingerprints = np.array(fingerprints, np.uint64)
    pairs = np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )
    return reference_connected_components(ids.tolist(), ids[pairs].tolist())


def expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = components(list(fingerprints), list(fingerprints.values()))
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, root == doc_id)
        for doc_id, root in sorted(roots.items())
    ]


def make_random_fingerprints(n: int) -> np.ndarray:
    """Generate random fingerprints, each paired with a variant 1-5 bit flips away, including one dense cluster."""
    rng = np.random.default_rng(n)
    bases = rng.integers(0, 2**64, n, np.uint64)
    bases[: n // 3] = bases[0]
    flip_masks = np.uint64(1) << rng.integers(0, 64, (n, 5), np.uint64)
    flip_masks *= np.arange(5) < rng.integers(1, 6, (n, 1))
    return np.unique(
        np.concatenate([bases, bases ^ np.bitwise_xor.reduce(flip_masks, axis=1)])
    )


@pytest.mark.parametrize("n", [1, 2, 9, 700])
def test_page_index_matches_brute_force_hamming_search(n):
    fingerprints = make_random_fingerprints(n)
    differing_bits = fingerprints[:, None] ^ fingerprints
    within_distance = (np.bitwise_count(differing_bits) <= 3) & (
        np.bitwise_count(differing_bits >> 32) <= 1
    )
    actual_pairs = np.hstack(
        [np.stack(pairs) for pairs in PageIndex(fingerprints).search(fingerprints, 3)]
    )
    assert sorted(actual_pairs.T.tolist()) == np.argwhere(within_distance).tolist()


@pytest.mark.parametrize(("max_distance", "page_fingerprints"), [(3, 60), (4, 100_000)])
def test_edges_preserve_connectivity_across_pages(
    spark, max_distance, page_fingerprints
):
    fingerprints = make_random_fingerprints(1500)
    nodes_df = spark.createDataFrame(
        pa.table(
            {"node": np.arange(len(fingerprints)), "bits": fingerprints.view(np.int64)}
        )
    )
    edges = find_near_duplicate_edges(
        nodes_df, max_distance, ScratchDirectory(spark), page_fingerprints
    ).collect()
    assert reference_connected_components(
        range(len(fingerprints)), edges
    ) == components(list(range(len(fingerprints))), fingerprints, max_distance)


def test_connected_components_merge_across_tasks(spark):
    node_ids = np.random.default_rng(0).permutation(900).tolist()
    edges = [
        *zip(node_ids[:299], node_ids[1:300], strict=True),
        *((node_ids[300], node) for node in node_ids[300:700]),
    ]
    edges += [*zip(node_ids[700::2], node_ids[701::2], strict=True)] * 2
    edges_df = spark.createDataFrame(
        pa.table(dict(zip(("node", "other"), zip(*edges, strict=True), strict=True)))
    )
    result_df = connected_components(
        edges_df, ScratchDirectory(spark), links_per_task=400
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(node_ids, edges).items()
        if node != root
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_deduplication_handles_edge_case_rows(spark):
    long_text = make_random_text(1, 4000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-3, long_text),
        (2**62, long_text.upper() + " more"),
        (30, "zz"),
        (31, "TWO\twords"),
    ]
    duplicate_or_null_id_rows = [
        (30, "aa"),
        (30, None),
        (31, "TWO\twords"),
        (None, long_text),
        (None, long_text),
    ]
    docs_df = documents(
        spark, rows + duplicate_or_null_id_rows, bits="b", kept="k", row="r"
    )
    expected_null_id_rows = [
        (None, f"{reference_simhash(long_text):016x}", None, True)
    ] * 2
    assert Counter(map(tuple, group_near_duplicates(docs_df).collect())) == Counter(
        expected_rows(rows) + expected_null_id_rows
    )

    deduplicated_rows = [
        (doc_id, dict(rows)[doc_id])
        for doc_id, *_, is_kept in expected_rows(rows)
        if is_kept
    ] + duplicate_or_null_id_rows[-2:]
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        ("b", "k", "r", *row) for row in deduplicated_rows
    )


def test_query_matches_brute_force(spark, medium_snapshot):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_snapshot, "documents")
    ]
    assert sorted(
        map(tuple, queries.simhash_near_dedup(spark, medium_snapshot).collect())
    ) == expected_rows(rows)
