"""Round-trip tests for directly addressable codes and token store files."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import queries
from postlens.llm.addressable_codes import AddressableCodes, encode
from postlens.llm.token_store import TokenStore, write_token_store
from postlens.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_random_text,
    read_table_rows,
)

NAME = "byte_bpe_50k.json"


@settings(max_examples=150, deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 1024, 3000]),
    st.sampled_from([None, (32,), (8, 8, 8, 8), (1, 3, 28), (12, 4, 5, 11)]),
    st.integers(0, 1000),
)
def test_random_access_and_range_reads_round_trip(n_ids, widths, seed):
    rng = np.random.default_rng(seed)
    ids = (rng.integers(0, 2**32, n_ids) >> rng.integers(0, 33, n_ids)).astype(
        np.uint32
    )
    codes = AddressableCodes(encode(ids, widths))
    positions = rng.permutation(n_ids)
    start, stop = sorted(rng.integers(0, n_ids + 1, 2).tolist())
    assert np.array_equal(codes.take(positions), ids[positions])
    assert np.array_equal(codes.between(start, stop), ids[start:stop])
    assert np.array_equal(codes.between(0, n_ids), ids)


def test_auto_widths_compress_better_than_fixed_and_invalid_input_raises():
    ids = np.random.default_rng(0).zipf(1.3, 50_000).clip(max=50_000).astype(np.uint32)
    assert all(
        len(encode(ids)) < len(encode(ids, widths))
        for widths in [(16,), (8, 8), (12, 4)]
    )
    with pytest.raises(ValueError, match="more than 8 bits"):
        encode(ids, (4, 4))
    with pytest.raises(IndexError):
        AddressableCodes(encode(ids)).take(np.array([len(ids)]))


def test_edge_case_rows_are_stored_in_order_and_every_token_is_addressable(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, make_random_text(1, 900)),
        (-5, "first"),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
    ]
    store_dir = tmp_path / "token store"
    write_token_store(
        documents(spark, rows, start="s", ids="i"),
        Vocabulary.load(NAME, 2),
        str(store_dir),
    )
    (store_dir / "tokens-000000-lost.dac").write_bytes(
        b"made-up remains of a lost task"
    )
    store = TokenStore(spark, str(store_dir))

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [0, *accumulate(map(len, ids))][:-1]
    expected = Counter(
        (doc_id, (*reference_token_ids(NAME, text), 2)) for doc_id, text in rows
    )
    assert (
        Counter(zip((row.doc_id for row in stored_rows), ids, strict=True)) == expected
    )

    expected_tokens = [
        (row.doc_id, token)
        for row, tokens in zip(stored_rows, ids, strict=True)
        for token in tokens
    ]
    lookup_rows = (
        store.tokens_at(spark.range(-3, len(expected_tokens) + 3).toDF("position"))
        .orderBy("position")
        .collect()
    )
    assert [(row.doc_id, row.token_id) for row in lookup_rows] == expected_tokens


def test_empty_table_writes_empty_store_and_overwrite_raises(spark, tmp_path):
    args = (documents(spark, []), Vocabulary.load(NAME, 2), str(tmp_path / "tokens"))
    assert write_token_store(*args).documents().count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_query_checksums_match_reference_tokenizer(spark, medium_snapshot):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(medium_snapshot, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(NAME, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.addressable_tokens(spark, medium_snapshot).collect()))
        == expected
    )
