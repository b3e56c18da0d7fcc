"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length id encoding with random access.

Level 0 stores the low-order bits of every id. A continuation bitmap marks the ids that have more bits. Only those
have a chunk in the next level, indexed by their rank in the bitmap. A rank directory makes that a constant-time lookup.

The serialized format is a sequence of little-endian 64-bit words:

    number of levels
    for each level:   chunk width in bits, number of chunks
    for each level:   the chunks, packed `64 // width` per word from the least significant bit
    and, except for the last level:   the continuation bitmap, then the count of set bits before each 8-word block
"""

from dataclasses import dataclass

import numpy as np

from postlens.llm.batches import lengths_to_offsets

WORD = np.dtype("<u8")

_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK
_FLAG_BITS = 1 + 1 / _WORDS_PER_RANK


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_index, slot = np.divmod(indices, 64 // self.width)
        return (self.chunks[word_index] >> (slot * self.width).astype(WORD)).astype(
            np.uint32
        ) & self._mask

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        chunks_per_word = 64 // self.width
        words = self.chunks[start // chunks_per_word : -(-stop // chunks_per_word)]
        unpacked = np.empty((len(words), chunks_per_word), np.uint32)
        for slot in range(chunks_per_word):
            unpacked[:, slot] = words >> (slot * self.width)
        return unpacked.ravel()[start % chunks_per_word :][: stop - start] & self._mask

    def flags_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).astype(WORD) & 1).astype(
            bool
        )

    def flags_between(self, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(
            self.bitmap.view(np.uint8)[start >> 3 : (stop + 7) >> 3], bitorder="little"
        )
        return bits[start & 7 :][: stop - start].view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using one directory entry and at most eight bitmap words."""
        block, bit_offset = np.divmod(indices, _BITS_PER_RANK)
        n_low_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        ).astype(WORD)
        prefix_bits = self.bitmap.reshape(-1, _WORDS_PER_RANK)[block] & ~(
            np.uint64(2**64 - 1) << n_low_bits
        )
        return (
            self.directory[block] + np.bitwise_count(prefix_bits).sum(axis=1)
        ).astype(np.int64)

    @property
    def _mask(self) -> int:
        return (1 << self.width) - 1


class AddressableCodes:
    """A zero-copy view of a serialized sequence of ids."""

    def __init__(self, words: np.ndarray):
        n_levels = int(words[0])
        level_headers = words[1 : 1 + 2 * n_levels].reshape(-1, 2).tolist()
        words = words[1 + 2 * n_levels :]
        self._size = level_headers[0][1]
        self._levels = []
        for level_number, (width, n_chunks) in enumerate(level_headers, start=1):
            n_blocks = n_chunks // _BITS_PER_RANK + 1 if level_number < n_levels else 0
            section_sizes = (
                -(-n_chunks // (64 // width)),
                n_blocks * _WORDS_PER_RANK,
                n_blocks,
            )
            *sections, words = np.split(words, np.cumsum(section_sizes))
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._size

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the ids at the given indices."""
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._size:
            raise IndexError(f"Places must lie between 0 and {self._size - 1}.")
        ids = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            ids[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_next = level.flags_at(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift = shift + level.width
        return ids

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)` with at most one rank lookup per level."""
        if not 0 <= start <= stop <= self._size:
            raise IndexError(f"The range must lie between 0 and {self._size}.")
        return self._between(0, start, stop)

    def _between(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        ids = level.chunks_between(start, stop)
        if level is not self._levels[-1]:
            pending = np.flatnonzero(level.flags_between(start, stop))
            next_start = int(level.rank(np.array([start]))[0])
            ids[pending] |= (
                self._between(depth + 1, next_start, next_start + len(pending))
                << level.width
            )
        return ids


def compute_optimal_widths(ids: np.ndarray) -> tuple[int, ...]:
    """Compute the chunk widths that minimize the encoded size, by dynamic programming from the highest bit."""
    n_bits = max(1, int(ids.max(initial=0)).bit_length())
    best = {n_bits: (0.0, ())}
    for low in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(ids >= 1 << low) if low else len(ids)
        best[low] = min(
            (
                n_chunks * (64 / (64 // (high - low)) + _FLAG_BITS * (high < n_bits))
                + cost,
                (high - low, *widths),
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def encode(ids: np.ndarray, widths: tuple[int, ...] | None = None) -> np.ndarray:
    """Serialize unsigned 32-bit ids using the given chunk widths, or the optimal widths by default."""
    widths = widths or compute_optimal_widths(ids)
    if int(ids.max(initial=0)) >> sum(widths):
        raise ValueError(f"An id needs more than {sum(widths)} bits.")
    header, sections = [len(widths)], []
    for level_number, width in enumerate(widths, start=1):
        header += [width, len(ids)]
        sections.append(_bit_pack_chunks(ids & (1 << width) - 1, width))
        if level_number < len(widths):
            has_next = ids >= 1 << width
            sections += _build_bitmap_and_rank_directory(has_next)
            ids = np.compress(has_next, ids) >> width
    return np.concatenate([np.array(header, WORD), *sections])


def _bit_pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = 64 // width
    words = np.zeros(-(-len(chunks) // chunks_per_word), WORD)
    for slot in range(chunks_per_word):
        slot_chunks = chunks[slot::chunks_per_word].astype(WORD)
        words[: len(slot_chunks)] |= slot_chunks << (slot * width)
    return words


def _build_bitmap_and_rank_directory(flags: np.ndarray) -> list[np.ndarray]:
    bitmap = np.zeros((len(flags) // _BITS_PER_RANK + 1) * _WORDS_PER_RANK, WORD)
    bitmap.view(np.uint8)[: (len(flags) + 7) >> 3] = np.packbits(
        flags, bitorder="little"
    )
    block_counts = np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_RANK).sum(axis=1)
    return [bitmap, lengths_to_offsets(block_counts)[:-1].astype(WORD)]
