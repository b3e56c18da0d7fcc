"""Cached tokenization from a `tokenizer.json`: the same ids as the `tokenizers` library, several times faster.

Most words in a corpus are repeats. For supported tokenizers, texts are split at boundaries that BPE never merges
across, and only the distinct fragments missing from the worker's cache are passed to the library.
"""

import codecs
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from postlens.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    to_bytes_and_offsets,
    text_slices,
    to_binary_array,
)
from postlens.llm.words import pack_prefix_bytes, mix64

TOKEN_DTYPE = np.dtype("<u4")
MEMO_BYTES = 128 << 20

_TEXT_BYTES_PER_SLICE = 2 << 20
_FRAGMENTS_AT_ONCE = 1 << 16
_WORDS_PER_LINE = 200
_BYTES_PER_SLOT = (
    32  # Three 64-bit words in the hash table plus two token ids in the pool.
)

_BYTE_LEVEL = "byte level"
_WORD_LEVEL = "word level"
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"

# The pre-tokenizer pattern and normalizer used by word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}

# BPE byte-to-Unicode mapping: printable non-space bytes map to themselves, the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class EncodedBatch(NamedTuple):
    """Documents with flattened token ids. Document `i` has `ids[bounds[i]:bounds[i + 1]]`, including its end id."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


Encoder = Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    With `plain_specials`, special token strings in the input are encoded as ordinary text. `memo_bytes` is the
    approximate fragment cache size per Python worker; it trades memory for speed and does not affect the output.
    """

    definition: str
    end_id: int
    plain_specials: bool = False
    memo_bytes: int = MEMO_BYTES

    @classmethod
    def load(
        cls, name: str, end_id: int, folder: str | None = None, **settings: bool | int
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder` (default `$TOKENIZER_DIR`). Executors do not need the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, **settings)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encoder(self, spark: SparkSession) -> Encoder:
        """Return a function that encodes batches of `doc_id` and `text` on executors. Null text is treated as empty."""
        get_tokenizer = cache_per_worker(spark, lambda: CachingTokenizer(self))

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            for batch in batches:
                for doc_slice in text_slices(
                    batch["text"], _TEXT_BYTES_PER_SLICE, release=False
                ):
                    yield EncodedBatch(
                        batch["doc_id"][doc_slice],
                        *get_tokenizer().encode(batch["text"][doc_slice]),
                    )

        return encode


class CachingTokenizer:
    """A tokenizer that caches the token ids of short fragments in a fixed-size, direct-mapped hash table.

    Each slot has three 64-bit words: two for the key (the fragment's bytes and length) and one for the offset and
    count of its ids in the pool. On a collision, the new fragment evicts the existing entry.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = _FragmentTokenizer(vocabulary)
        self._end_id = vocabulary.end_id
        self._slot_bits = (
            max(2, vocabulary.memo_bytes // _BYTES_PER_SLOT).bit_length() - 1
        )
        self._table = np.zeros((1 << self._slot_bits, 3), np.uint64)
        self._pool = np.zeros(2 * len(self._table), TOKEN_DTYPE)
        self._n_pooled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = to_bytes_and_offsets(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self._tokenizer.family:
            split_mask[1 : len(data) - 1] = _safe_split_mask(data)
        split_mask[byte_offsets] = True
        splits = np.flatnonzero(split_mask)

        chunks = [
            splits[start : start + _FRAGMENTS_AT_ONCE + 1]
            for start in range(0, len(splits), _FRAGMENTS_AT_ONCE)
        ]
        encoded_chunks = [
            self._ids_of(data[chunk[0] : chunk[-1]], chunk - chunk[0])
            for chunk in chunks
        ]
        ids, n_ids = map(np.concatenate, zip(*encoded_chunks, strict=True))
        token_offsets = lengths_to_offsets(n_ids)[np.searchsorted(splits, byte_offsets)]
        return np.insert(
            ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(byte_offsets))

    def _ids_of(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-fragment token counts for the fragments delimited by `offsets`."""
        lengths = np.minimum(np.diff(offsets), 16)
        key_low = pack_prefix_bytes(data, offsets[:-1], lengths)
        key_high = (
            pack_prefix_bytes(data, offsets[:-1] + 8, (lengths - 8).clip(0, 7))
            | lengths.view(np.uint64) << 56
        )
        slots = (mix64(key_low + mix64(key_high)) >> 64 - self._slot_bits).view(
            np.int64
        )
        cached_low, cached_high, pool_spans = self._table.take(slots, axis=0).T
        misses = np.flatnonzero((cached_low != key_low) | (cached_high != key_high))

        fragments = to_binary_array(data, offsets).take(misses).dictionary_encode()
        new_ids, starts, n_ids = self._tokenizer.encode(
            fragments.dictionary.cast(pa.large_string())
        )
        if self._n_pooled + len(new_ids) > len(self._pool):
            self._pool = np.concatenate([self._pool, new_ids])
        self._pool[self._n_pooled :][: len(new_ids)] = new_ids
        pool_spans[misses] = (starts + self._n_pooled << 32 | n_ids)[
            fragments.indices.to_numpy()
        ]
        self._n_pooled += len(new_ids)
        cacheable = misses[lengths[misses] < 16]
        self._table[slots[cacheable]] = np.column_stack(
            [key_low[cacheable], key_high[cacheable], pool_spans[cacheable]]
        )

        n_ids = (pool_spans & 0xFFFFFFFF).view(np.int64)
        ids = self._pool.take(concat_ranges((pool_spans >> 32).view(np.int64), n_ids))
        if self._n_pooled > 2 * len(self._table):
            self._table[:], self._n_pooled = 0, 0
        return ids, n_ids


class _FragmentTokenizer:
    """A `Tokenizer` wrapper with a fast path: plain words bypass its regexes and go to the BPE model in batches."""

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.family = _detect_bpe_family(json.loads(vocabulary.definition))
        self._whole = Tokenizer.from_str(vocabulary.definition)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._whole.encode_special_tokens = vocabulary.plain_specials
        if self.family:
            self._model_only = Tokenizer(self._whole.model)
            self._model_only.pre_tokenizer = WhitespaceSplit()
            vocab = self._whole.get_vocab()
            suffix = self._whole.model.end_of_word_suffix or ""
            self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
            self._token_bytes[list(vocab.values())] = [
                len(token.removesuffix(suffix)) for token in vocab
            ]

    def encode(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, along with each fragment's start offset and token count."""
        is_plain = np.asarray(
            pc.match_substring_regex(fragments, _PLAIN_WORD_PATTERN)
        ) & bool(self.family)
        starts, n_ids = np.zeros((2, len(fragments)), np.int64)
        ids, offsets = _encode_batch(
            self._whole, fragments.filter(~is_plain).to_pylist()
        )
        starts[~is_plain], n_ids[~is_plain] = offsets[:-1], np.diff(offsets)
        if is_plain.any():
            word_ids, offsets = self._encode_words(
                *to_bytes_and_offsets(fragments.filter(is_plain))
            )
            starts[is_plain], n_ids[is_plain] = len(ids) + offsets[:-1], np.diff(
                offsets
            )
            ids = np.concatenate([ids, word_ids])
        return ids, starts, n_ids

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words and return their token ids and per-word token offsets.

        A word's tokens cover exactly its bytes, so word boundaries can be recovered from the token byte lengths.
        """
        lines = [
            line.tobytes()
            for line in np.split(data, offsets[_WORDS_PER_LINE:-1:_WORDS_PER_LINE])
        ]
        if self.family == _WORD_LEVEL:
            lines, offsets = [
                line.decode().lower().encode() for line in lines
            ], offsets - np.arange(len(offsets))
        space = _BYTE_TO_UNICODE[ord(" ")]
        separator = " " if self.family == _WORD_LEVEL else f" {space}"
        mapped_lines = [
            codecs.charmap_decode(line, "strict", _BYTE_TO_UNICODE)[0].replace(
                space, separator
            )
            for line in lines
        ]
        ids, _ = _encode_batch(self._model_only, mapped_lines)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    id_lists = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE), lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64)
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over `data[1:-1]` marking the bytes before which the text can safely be split.

    These are a space or newline after a visible character, a space before one, and a period or comma after a lowercase
    letter. UTF-8 sequences that start with C2, E1, E2 or E3 may be whitespace, so they do not count as visible.
    """
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    prev_is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    next_is_visible = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    prev_is_lowercase = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return (
        (curr_byte == ord(" ")) & (prev_is_visible | next_is_visible)
        | (curr_byte == ord("\n")) & prev_is_visible
        | ((curr_byte == ord(".")) | (curr_byte == ord(","))) & prev_is_lowercase
    )


def _detect_bpe_family(definition: dict) -> str | None:
    """Return the byte-based BPE family if `_safe_split_mask` is known to preserve its token ids, otherwise None."""
    model = definition["model"]
    if (
        model.get("type") != "BPE"
        or model.get("dropout")
        or model.get("continuing_subword_prefix")
    ):
        return None
    alphabet = {
        char + suffix
        for char in _BYTE_TO_UNICODE
        for suffix in ("", model.get("end_of_word_suffix") or "")
    }
    if not alphabet <= model["vocab"].keys() or not all(
        map(_is_delimited_token, definition["added_tokens"])
    ):
        return None
    pre_tokenizer = definition["pre_tokenizer"] or {}
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ] if not definition["normalizer"]:
            return _BYTE_LEVEL
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ] if (
            pattern == _WORD_PATTERN and definition["normalizer"] == _WORD_NORMALIZER
        ):
            return _WORD_LEVEL
    return None


def _is_delimited_token(token: dict) -> bool:
    name = token["content"].removeprefix("<|").removesuffix("|>")
    return (
        token["content"] == f"<|{name}|>"
        and name.isidentifier()
        and not (token["lstrip"] or token["rstrip"])
    )
