"""Test the separator scan against a sequential reference that reads one token id at a time."""

from collections import Counter

import numpy as np
import pytest

from postlens.llm.__main__ import main
from postlens.llm.token_counts import (
    FlatFormat,
    count_tokens,
    list_flat_files,
    write_flat_files,
)
from postlens.llm.tokenizing import Vocabulary
from tests.helpers import session_options
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_random_text,
)


def reference_document_spans(ids: list[int], separator: int) -> list[tuple]:
    spans, start = [], 0
    for pos, token in enumerate(ids):
        if token == separator:
            spans.append((len(spans), start, pos - start, True))
            start = pos + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (4, 7)])
def test_merges_document_spans_across_blocks(spark, tmp_path, id_bytes, block_tokens):
    layout = FlatFormat(0x0100, id_bytes)
    token_dir = tmp_path / "token files"
    ids_by_file = {
        # With one id per block, this file exercises both levels of the prefix scan.
        "long.bin": np.random.default_rng(0)
        .choice([0x0100, 1, 2, 3], 9000, p=[0.02, 0.38, 0.3, 0.3])
        .tolist(),
        "empty.bin": [],
        "separators.bin": [0x0100] * 15,
        "no separator.bin": [5] * 30,
        # The separator's two-byte pattern also appears unaligned, across an id boundary.
        "straddling.bin": [2, 1, 0x0100, 9],
    }
    token_dir.mkdir()
    for name, ids in ids_by_file.items():
        np.array(ids, layout.dtype).tofile(token_dir / name)
    files_df = list_flat_files(spark, str(token_dir))
    edge_case_df = (
        files_df.union(files_df)
        .union(spark.sql("VALUES (NULL, 4L), ('x', NULL)"))
        .selectExpr("*", "1 AS block")
    )

    rows = count_tokens(edge_case_df, layout, block_tokens).collect()
    actual = [
        (row.path.rpartition("/")[2].replace("%20", " "), *row[1:]) for row in rows
    ]
    assert sorted(actual) == sorted(
        (name, *row)
        for name, ids in ids_by_file.items()
        for row in reference_document_spans(ids, 0x0100)
    )


def test_exported_corpus_counts_match_reference_tokenizer(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_random_text(1, 5000)),
        (20, "same id"),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
    ]
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 50256, plain_specials=True)
    export = write_flat_files(
        documents(spark, rows, path="p", ordinal="o"),
        vocabulary,
        str(tmp_path / "flat"),
    )
    counts_df = count_tokens(export.files(), export.layout, 1000).join(
        export.order(), ["path", "ordinal"], "full"
    )
    expected = [
        (doc_id, len(reference_token_ids("byte_bpe_50k.json", text, True)))
        for doc_id, text in rows
    ]
    assert Counter(
        map(tuple, counts_df.select("doc_id", "n_tokens").collect())
    ) == Counter(expected)


def test_empty_table_exports_no_documents(spark, tmp_path):
    export = write_flat_files(
        documents(spark, []),
        Vocabulary.load("byte_bpe_50k.json", 50256),
        str(tmp_path / "flat"),
    )
    assert count_tokens(export.files(), export.layout).count() == 0


def test_rejects_separator_collisions_and_truncated_files(spark, tmp_path):
    with pytest.raises(Exception, match="encodes to the separator"):
        write_flat_files(
            documents(spark, ["Stop!"]),
            Vocabulary.load("byte_bpe_50k.json", 0),
            str(tmp_path / "flat"),
        )
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="ends within a token id"):
        count_tokens(list_flat_files(spark, str(tmp_path)), FlatFormat(0)).collect()


def test_cli_counts_tokens_in_external_files(spark, tmp_path):
    np.array([5, 6, 70_000, 70_000, 7], "<u4").tofile(tmp_path / "shard.ids")
    options = ["--separator", "70000", "--id-bytes", "4", "--pattern", "*.ids"]
    with session_options(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["token_counts", str(tmp_path), str(tmp_path / "counts"), *options])
    counts_df = spark.read.parquet(str(tmp_path / "counts")).select(
        "ordinal", "n_tokens", "terminated"
    )
    assert sorted(counts_df.collect()) == [(0, 2, True), (1, 0, True), (2, 1, False)]
