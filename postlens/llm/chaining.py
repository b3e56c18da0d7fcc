"""Collinear chaining of matches between two texts, and alignment of the resulting chains (based on Li, 2018).

A chain is a sequence of matches that occur in the same order in both texts. Its score is the number of matched words
minus a gap cost per skipped word. Because the gap cost separates into one term per match, finding the best
predecessor of a match is a prefix-maximum query, which a Fenwick tree answers in logarithmic time.
"""

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise, product
from typing import NamedTuple

GAP_COST = 0.05

_MAX_GAP_EDITS = 10
_MAX_GAP_WORDS = 1000
_MAX_EDITS_WITHOUT_GAIN = 4
_RAGGED_PENALTY = 3  # Extend a passage over partially matching ends where at least two in three words match.
_NO_PREDECESSOR = (float("-inf"), -1)


class Match(NamedTuple):
    """An ungapped, word-by-word match between a text and its source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A text span aligned to a source span using `edits` single-word edits."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.stop - self.start, self.source_stop - self.source_start
        )


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries. Values can only increase."""

    def __init__(self, size: int):
        self._tree = [_NO_PREDECESSOR] * (size + 1)

    def raise_to(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self._tree):
            self._tree[place] = max(self._tree[place], value)
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        best = _NO_PREDECESSOR
        while place:
            best = max(best, self._tree[place])
            place &= place - 1
        return best


def find_best_chains(
    matches: Sequence[Match], max_overlap: int, gap_cost: float = GAP_COST
) -> Iterator[list[Match]]:
    """Partition matches into chains, best first. Adjacent matches in a chain overlap by at most `max_overlap` words.

    Every match must be longer than `max_overlap`.
    """
    matches = sorted(matches)
    by_end = sorted(
        range(len(matches)),
        key=lambda i: matches[i].start + matches[i].length,
        reverse=True,
    )
    source_ends = sorted({match.source_start + match.length for match in matches})
    tree = _MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for start, source_start, length in matches:
        while (
            by_end
            and matches[by_end[-1]].start + matches[by_end[-1]].length
            <= start + max_overlap
        ):
            candidate = matches[idx := by_end.pop()]
            value = scores[idx] + gap_cost * (
                candidate.start + candidate.source_start + 2 * candidate.length
            )
            tree.raise_to(
                bisect_left(source_ends, candidate.source_start + candidate.length),
                (value, idx),
            )
        value, idx = tree.before(
            bisect_left(source_ends, source_start + max_overlap + 1)
        )
        gain = value - gap_cost * (start + source_start)
        scores.append(length + max(0, gain))
        predecessors.append(idx if gain > 0 else -1)

    unused = set(range(len(matches)))
    for idx in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while idx in unused:
            unused.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chain(
    text: list[int],
    source: list[int],
    chain: Sequence[Match],
    min_identity: float,
    min_words: int = 0,
) -> Iterator[Alignment]:
    """Yield the alignments along a chain whose word-level identity is at least `min_identity`.

    Gaps between exact matches are aligned, and both ends are extended to maximize the score. A chain is repeatedly
    split at its worst gap while that gap needs too many edits or the alignment misses the thresholds. An alignment
    shorter than `min_words` is extended using its remaining edit budget, and dropped if it cannot reach that length.
    """
    anchors = list(_find_exact_matches(text, source, chain))
    gap_edits = [
        _count_gap_edits(
            text[a.start + a.length : b.start],
            source[a.source_start + a.length : b.source_start],
        )
        for a, b in pairwise(anchors)
    ]
    cumulative_edits = [0, *accumulate(gap_edits)]
    pending = [(0, len(anchors) - 1)] if anchors else []
    while pending:
        first, last = pending.pop()
        worst_gap = max(
            range(first, last),
            key=lambda i: (gap_edits[i], -abs(2 * i - first - last)),
            default=None,
        )
        if worst_gap is None or gap_edits[worst_gap] <= _MAX_GAP_EDITS:
            head, tail = anchors[first], anchors[last]
            bounds = (
                head.start,
                tail.start + tail.length,
                head.source_start,
                tail.source_start + tail.length,
            )
            core = Alignment(*bounds, cumulative_edits[last] - cumulative_edits[first])
            if alignment := completed(text, source, core, min_identity, min_words):
                yield alignment
                continue
        if worst_gap is not None:
            pending += [(worst_gap + 1, last), (first, worst_gap)]


def completed(
    text: list[int],
    source: list[int],
    core: Alignment,
    min_identity: float,
    min_words: int,
) -> Alignment | None:
    """Extend both ends of `core`. Return None if the result does not meet `min_identity` and `min_words`."""
    extended = _extend_alignment(text, source, core, 1 / max(1 - min_identity, 1e-9))
    if extended.stop - extended.start < min_words:
        return _extend_to_min_length(text, source, core, min_identity, min_words)
    relaxed = _extend_alignment(text, source, extended, _RAGGED_PENALTY)
    return next(
        (
            candidate
            for candidate in (relaxed, extended)
            if candidate.identity >= min_identity
        ),
        None,
    )


def edit_budget(min_identity: float, min_words: int) -> int:
    """Return the number of edits allowed for `min_words` matching words at `min_identity`."""
    return int(min_words / max(min_identity, 1 / min_words)) - min_words


def multiset_intersection_size(
    left: Iterable[Hashable], right: Iterable[Hashable]
) -> int:
    """Return the size of the multiset intersection, an upper bound on the matching items in any alignment."""
    counts, n_common = {}, 0
    for item in left:
        counts[item] = counts[item] + 1 if item in counts else 1
    for item in right:
        if item in counts and counts[item]:
            counts[item] -= 1
            n_common += 1
    return n_common


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the Levenshtein distance, encoding each DP column as two bit vectors (Myers, 1999)."""
    if left == right:
        return 0
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = column_mask, 0
    for word in right:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _count_gap_edits(text_gap: list[int], source_gap: list[int]) -> int:
    """Count a gap's edits. A very long gap counts as all edits, so the chain splits and both parts extend into it."""
    max_length = max(len(text_gap), len(source_gap))
    return (
        max_length
        if max_length > _MAX_GAP_WORDS
        else edit_distance(text_gap, source_gap)
    )


def _find_exact_matches(
    text: list[int], source: list[int], chain: Sequence[Match]
) -> Iterator[Match]:
    """Yield the non-overlapping exact matches within a chain."""
    stop = source_stop = 0
    for start, source_start, length in chain:
        overlap = max(0, stop - start, source_stop - source_start)
        stop = start + length
        source_stop = source_start + length
        start = start + overlap
        source_start = source_start + overlap
        left, right = text[start:stop], source[source_start:source_stop]
        mismatches = (
            []
            if left == right
            else [i for i, (a, b) in enumerate(zip(left, right, strict=True)) if a != b]
        )
        for before, after in pairwise([-1, *mismatches, len(left)]):
            if after > before + 1:
                yield Match(
                    start + before + 1, source_start + before + 1, after - before - 1
                )


def _extend_alignment(
    text: list[int], source: list[int], core: Alignment, penalty: float
) -> Alignment:
    before = _find_best_extension(
        text, source, core.start - 1, core.source_start - 1, -1, penalty
    )
    return _apply_extensions(
        core,
        before,
        _find_best_extension(text, source, core.stop, core.source_stop, +1, penalty),
    )


def _extend_to_min_length(
    text: list[int],
    source: list[int],
    core: Alignment,
    min_identity: float,
    min_words: int,
) -> Alignment | None:
    """Find the best extension of `core` that meets `min_words` and `min_identity`, with a matching word at each end."""
    max_edits = edit_budget(min_identity, min_words) - core.edits
    before = text[: core.start][::-1], source[: core.source_start][::-1]
    after = text[core.stop :], source[core.source_stop :]
    n_words = core.stop - core.start
    n_source_words = core.source_stop - core.source_start
    n_missing = int(min_words * min_identity) - n_words
    window_size = n_missing + max(0, max_edits)
    if (
        sum(
            multiset_intersection_size(a[:window_size], b[:window_size])
            for a, b in (before, after)
        )
        < n_missing
    ):
        return None
    best, best_score = None, float("-inf")
    for left, right in product(
        _iter_extension_candidates(*before, max_edits),
        _iter_extension_candidates(*after, max_edits),
    ):
        n = n_words + left[0] + right[0]
        edits = core.edits + left[2] + right[2]
        is_better = n >= min_words and n - 2 * edits > best_score
        if (
            is_better
            and 1 - edits / max(n, n_source_words + left[1] + right[1]) >= min_identity
        ):
            best = _apply_extensions(core, left, right)
            best_score = n - 2 * edits
    return best


def _iter_extension_candidates(
    text: list[int], source: list[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (text length, source length, edits) up to the last matching word, for each diagonal and edit count."""
    yield 0, 0, 0
    n_text, n_source = len(text), len(source)
    wavefront = [-1] * (
        2 * max_edits + 3
    )  # Negative diagonals are indexed from the end.
    for edits in range(max_edits + 1):
        prev_wavefront = wavefront
        wavefront = wavefront.copy()
        for diagonal in range(max(-edits, -n_text), min(edits, n_source) + 1):
            limit = n_text if n_text + diagonal < n_source else n_source - diagonal
            prev_n = prev_wavefront[diagonal]
            if prev_n == limit:
                continue
            n = min(
                limit,
                max(
                    prev_n + 1,
                    prev_wavefront[diagonal + 1] + 1,
                    prev_wavefront[diagonal - 1],
                ),
            )
            while n < limit and text[n] == source[n + diagonal]:
                n += 1
            wavefront[diagonal] = n
            while n > prev_n and n > 0 and n + diagonal > 0:
                if text[n - 1] == source[n + diagonal - 1]:
                    yield n, n + diagonal, edits
                    break
                n -= 1


def _apply_extensions(
    core: Alignment, before: tuple[int, int, int], after: tuple[int, int, int]
) -> Alignment:
    (left, source_left, left_edits), (right, source_right, right_edits) = before, after
    bounds = (
        core.start - left,
        core.stop + right,
        core.source_start - source_left,
        core.source_stop + source_right,
    )
    return Alignment(*bounds, core.edits + left_edits + right_edits)


def _find_best_extension(
    text: list[int],
    source: list[int],
    place: int,
    source_place: int,
    step: int,
    penalty: float,
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) for the best extension in one direction, at `penalty` words per edit.

    For each edit count, the wavefront holds the furthest offset per diagonal. X-drop pruning ends the search.
    """
    n_text, n_source = (
        (len(text) - place, len(source) - source_place)
        if step > 0
        else (place + 1, source_place + 1)
    )
    best = (0, 0, 0)
    best_score = 0.0
    edits = 0
    wavefront = {0: 0}
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, n in wavefront.items():
            limit = min(n_text, n_source - diagonal)
            while (
                n < limit
                and text[place + step * n]
                == source[source_place + step * (n + diagonal)]
            ):
                n += 1
            score = n + min(0, diagonal) - penalty * edits
            if n > limit or score < best_score - penalty * _MAX_EDITS_WITHOUT_GAIN:
                continue
            if score >= best_score - 1e-9:
                best, best_score = (n, n + diagonal, edits), score
            for next_diagonal, next_n in (
                (diagonal, n + 1),
                (diagonal - 1, n + 1),
                (diagonal + 1, n),
            ):
                if next_wavefront.get(next_diagonal, -1) < next_n:
                    next_wavefront[next_diagonal] = next_n
        edits, wavefront = edits + 1, next_wavefront
    return best
