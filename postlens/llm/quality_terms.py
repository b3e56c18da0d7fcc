"""Word and style feature extraction for the quality classifier.

Words are feature-hashed into a fixed number of terms. The style terms are each word's shape (the character classes of
its first, middle and last byte), its length, and whether it repeats the previous word or ends an n-gram seen earlier
in the same text.
"""

import string

import numpy as np
import pyarrow as pa

from postlens.llm.batches import run_starts
from postlens.llm.words import hash_ngrams, split_on_whitespace
from postlens.models.sparse import SparseRows

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
)
_SYMBOL, _NON_ASCII, _N_KINDS = range(len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 3)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (idx for idx, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_NON_ASCII] * 128
)
_MAX_WORD_LENGTH = 20
_PHRASE_WORDS = 3

N_WORD_TERMS = 1 << 13
_SHAPE_TERM_OFFSET = N_WORD_TERMS
_LENGTH_TERM_OFFSET = _SHAPE_TERM_OFFSET + _N_KINDS**3
_REPEATED_WORD_TERM = _LENGTH_TERM_OFFSET + _MAX_WORD_LENGTH + 1
_REPEATED_PHRASE_TERM = _REPEATED_WORD_TERM + 1
N_TERMS = _REPEATED_PHRASE_TERM + 1

_WORDS_WEIGHT = 0.4  # L2 norm of a text's word vector; its style vector has unit norm.


def count_terms(texts: pa.Array) -> SparseRows:
    """Return a sparse matrix of term counts over each full text. A null or blank text has no terms."""
    words = split_on_whitespace(texts)
    text_idx = words.owners()
    hashes = words.hashes()
    lengths = words.stops - words.starts
    shapes = 0
    for positions in (words.starts, words.starts + lengths // 2, words.stops - 1):
        shapes = shapes * _N_KINDS + _BYTE_TO_CHAR_CLASS[words.data[positions]]

    row_offsets = text_idx * N_TERMS
    is_repeated_word = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    flat_idx = np.concatenate(
        [
            row_offsets + (hashes & N_WORD_TERMS - 1).view(np.int64),
            row_offsets + _SHAPE_TERM_OFFSET + shapes,
            row_offsets + _LENGTH_TERM_OFFSET + np.minimum(lengths, _MAX_WORD_LENGTH),
            row_offsets[1:][is_repeated_word] + _REPEATED_WORD_TERM,
            _repeated_phrase_text_indices(hashes, text_idx) * N_TERMS
            + _REPEATED_PHRASE_TERM,
        ],
        dtype=np.min_scalar_type(len(texts) * N_TERMS),
        casting="unsafe",
    )
    flat_idx.sort()
    starts = run_starts(flat_idx)
    rows, terms = np.divmod(flat_idx[starts].astype(np.int64), N_TERMS)
    counts = np.diff(starts, append=len(flat_idx)).astype(np.float32)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(texts) + 1)),
        terms.astype(np.uint16),
        counts,
    )


def apply_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Apply TF-IDF with square-root TF. Word and style terms are normalised separately so neither dominates."""
    weights = np.sqrt(counts.values) * idf[counts.columns]
    is_word = counts.columns < N_WORD_TERMS
    vector_idx = 2 * np.repeat(np.arange(len(counts.lengths)), counts.lengths) + is_word
    weights *= (
        np.where(is_word, _WORDS_WEIGHT, 1)
        / np.sqrt(np.bincount(vector_idx, weights * weights))[vector_idx]
    )
    return counts._replace(values=weights.astype(np.float32))


def _repeated_phrase_text_indices(
    hashes: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return the text index of each n-gram that duplicates an earlier one in the same text."""
    ngrams = hash_ngrams(hashes, _PHRASE_WORDS)
    within_text = text_idx[: len(ngrams)] == text_idx[_PHRASE_WORDS - 1 :]
    keys = np.sort(
        (text_idx[: len(ngrams)] << 44 | (ngrams >> 20).view(np.int64))[within_text]
    )
    return keys[1:][keys[1:] == keys[:-1]] >> 44
