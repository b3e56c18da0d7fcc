"""Vectorized word splitting and hashing over raw text bytes, without creating Python strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from postlens.llm.batches import lengths_to_offsets, concat_ranges, to_bytes_and_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts.

    Word `i` is `data[starts[i]:stops[i]]`. Text `t` contains the words in the range `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def folded(self) -> np.ndarray:
        """Return `data` with ASCII letters lowercased."""
        return self.data | (self.data - np.uint8(ord("A")) < 26) * np.uint8(0x20)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, ignoring ASCII case."""
        lowercased = self.folded()
        lengths = self.stops - self.starts
        hashes = mix64(
            pack_prefix_bytes(lowercased, self.starts, lengths)
            - lengths.view(np.uint64) * _HASH_MULTIPLIER
        )

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_chunks = pack_prefix_bytes(
            lowercased,
            self.starts[word_indices] + offsets,
            lengths[word_indices] - offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
            lengths_to_offsets(n_tail_chunks)[:-1],
        )
        return hashes


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    data, offsets = to_bytes_and_offsets(texts)
    return _runs(data, (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4), offsets)


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words, ignoring differences in case, punctuation and spacing."""
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80, and CJK punctuation with E3 80.
    punct_2byte = np.flatnonzero(data[:-1] == 0xC2)
    punct_3byte = np.flatnonzero((data[:-2] | 1 == 0xE3) & (data[1:-1] == 0x80))
    in_word[
        np.concatenate(
            [
                punct_2byte,
                punct_2byte + 1,
                punct_3byte,
                punct_3byte + 1,
                punct_3byte + 2,
            ]
        )
    ] = False
    return _runs(data, in_word, offsets)


def pack_prefix_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight leading bytes of each span of `data` into a uint64. Empty spans may start past the end."""
    windows = np.ndarray(
        len(data) + 8,
        "<u8",
        np.concatenate([data, np.zeros(16, np.uint8)]),
        strides=(1,),
    )
    return windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip")


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` consecutive words."""
    if len(word_hashes) < n:
        return np.zeros(0, np.uint64)
    return mix64(
        sliding_window_view(word_hashes, n)
        @ (mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which diffuses each input bit across all 64 output bits."""
    values = values + _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def _runs(data: np.ndarray, in_word: np.ndarray, offsets: np.ndarray) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
