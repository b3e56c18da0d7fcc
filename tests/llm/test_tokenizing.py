"""Test that fragment caching yields the same ids as encoding whole texts with the tokenizer library."""

import json
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postlens.llm import tokenizing
from postlens.llm.tokenizing import CachingTokenizer, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    make_random_text,
    read_table_rows,
)

TOKENIZER_NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXT_FRAGMENTS = [
    *" \n\t.,'!aZé\u0301\u00a0\u0085\u2003\u3000\u1680\x1c\x00ßİΣÿ×7日",
    *(
        "  ",
        " the",
        " The",
        "'s",
        "'ll",
        " É",
        "<|endoftext|>",
        " sixteenbyteslong",
        " fifteenbytelon",
    ),
]


@cache
def memo(name: str) -> CachingTokenizer:
    return CachingTokenizer(Vocabulary.load(name, end_id=7))


def encode_texts(tokenizer: CachingTokenizer, texts: list) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encode_texts(memo(name), texts) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@pytest.mark.parametrize("memo_bytes", [1 << 11, 1 << 16])
def test_token_ids_match_reference_when_cache_overflows(
    name, memo_bytes, small_snapshot, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_FRAGMENTS_AT_ONCE", 500)
    texts = EDGE_CASE_TEXTS + [
        row["text"] for row in read_table_rows(small_snapshot, "documents")
    ]
    tokenizer = CachingTokenizer(Vocabulary.load(name, 7, memo_bytes=memo_bytes))
    assert encode_texts(tokenizer, texts) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


def test_encodes_whole_texts_when_tokenizer_merges_across_words():
    vocabulary = Vocabulary.load(TOKENIZER_NAMES[0], 7)
    definition = json.loads(vocabulary.definition)
    definition["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    text = make_random_text(1, 50) + ".\nA new line"
    expected = (
        Tokenizer.from_str(json.dumps(definition))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_texts(
        CachingTokenizer(replace(vocabulary, definition=json.dumps(definition))), [text]
    ) == [[*expected, 7]]
