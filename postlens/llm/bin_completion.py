"""Bin packing by bin completion (Korf, 2002): branch and bound over whole bins instead of single items.

Each node fills the bin containing the largest remaining item. Its branches are the undominated completions, fullest
first. A branch is pruned once it wastes too much space to beat the incumbent. The incumbent comes from best-fit
decreasing, run at the root and periodically on the remaining items. Items of equal size are interchangeable, so the
search operates on counts per size.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np

Bin = tuple[int, ...]

_REFIT_FRACTION = 0.7
_MIN_SEARCH_STEPS = 200_000


class _RemainingItems:
    """Counts of unpacked items, with a bitset of their sizes and a reversed copy for finding pairs with a given sum."""

    def __init__(self, counts: list[int], capacity: int):
        self.capacity = capacity
        self.counts = list(counts)
        self.n_items = sum(counts)
        self.sizes = sum(1 << size for size, count in enumerate(counts) if count)
        self.mirrored = sum(
            1 << capacity - size for size, count in enumerate(counts) if count
        )

    def change(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            was_present = self.counts[size] > 0
            self.counts[size] += delta
            self.n_items += delta
            if was_present != (self.counts[size] > 0):
                self.sizes ^= 1 << size
                self.mirrored ^= 1 << self.capacity - size


def best_fit_decreasing(counts: list[int], capacity: int) -> list[Bin]:
    """Pack `counts[size]` items of each size, largest first, placing each in the fullest bin it fits in."""
    bins_by_residual: defaultdict[int, list[list[int]]] = defaultdict(list)
    bins, residual_bitset = [], 0
    for size in range(len(counts) - 1, 0, -1):
        for _ in range(counts[size]):
            if candidates := residual_bitset >> size:
                residual = size + (candidates & -candidates).bit_length() - 1
                best_bin = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_bitset ^= 1 << residual
            else:
                residual, best_bin = capacity, []
                bins.append(best_bin)
            best_bin.append(size)
            bins_by_residual[residual - size].append(best_bin)
            residual_bitset |= 1 << residual - size
    return list(map(tuple, bins))


def lower_bound(counts: list[int], capacity: int) -> int:
    """Return the wasted-space lower bound on the number of bins.

    The space left by an item larger than half a bin is wasted unless small enough items can fill it.
    """
    waste = carry = 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(0, -carry)
        carry = max(0, carry)
    return -(
        -(sum(size * count for size, count in enumerate(counts)) + waste) // capacity
    )


def pack_bins(sizes: np.ndarray, capacity: int, steps_per_item: int) -> list[Bin]:
    """Pack items with sizes from 1 to `capacity`, using no more bins than best-fit decreasing.

    The result is optimal if the search finishes within its step budget; otherwise it is the best packing found.
    """
    counts = np.bincount(sizes, minlength=capacity + 1).tolist()
    return _BinCompletionSearch(
        counts, capacity, max(_MIN_SEARCH_STEPS, steps_per_item * len(sizes))
    ).run()


class _BinCompletionSearch:
    def __init__(self, counts: list[int], capacity: int, max_steps: int):
        self._stock = _RemainingItems(counts, capacity)
        self._capacity = capacity
        self._steps = max_steps

    def run(self) -> list[Bin]:
        items, capacity = self._stock, self._capacity
        total_size = sum(size * count for size, count in enumerate(items.counts))
        incumbent = best_fit_decreasing(items.counts, capacity)
        min_bins = lower_bound(items.counts, capacity)
        # Store only the index of each branch. Its siblings are enumerated again when backtracking.
        path: list[Bin] = []
        branch_indices: list[int] = []
        waste = 0
        branch_index = 0
        refit_threshold = items.n_items * _REFIT_FRACTION

        while len(incumbent) > min_bins and self._steps > 0:
            max_waste = (len(incumbent) - 1) * capacity - total_size - waste
            if filled_bin := self._fill_bin(branch_index, max_waste):
                path.append(filled_bin)
                branch_indices.append(branch_index)
                waste = waste + capacity - sum(filled_bin)
                branch_index = 0
                if items.n_items <= refit_threshold:
                    refit_threshold = items.n_items * _REFIT_FRACTION
                    incumbent = min(
                        incumbent,
                        path + best_fit_decreasing(items.counts, capacity),
                        key=len,
                    )
            elif path:
                items.change(path[-1], +1)
                waste = waste - capacity + sum(path.pop())
                branch_index = branch_indices.pop() + 1
            else:
                break
        return min(
            incumbent, path + best_fit_decreasing(items.counts, capacity), key=len
        )

    def _fill_bin(self, branch_index: int, max_waste: int) -> Bin:
        """Remove and return the largest item and its completion at `branch_index`, or return () if there is none."""
        items = self._stock
        self._steps -= 1
        if max_waste < 0 or not items.n_items:
            return ()
        largest = items.sizes.bit_length() - 1
        items.change([largest], -1)
        completion = next(
            islice(
                self._completions(self._capacity - largest, max_waste),
                branch_index,
                None,
            ),
            None,
        )
        if completion is None:
            items.change([largest], +1)
            return ()
        items.change(completion, -1)
        return (largest, *completion)

    def _completions(self, residual: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated item sets that fill the `residual` capacity to within `max_waste`, fullest first."""
        items = self._stock
        if not residual or items.counts[residual]:
            yield (residual,) if residual else ()
            return

        # Fast path: try exact fits that are cheap to find first, since the search rarely needs any others.
        yield from self._exact_pairs(residual)
        if (greedy_fill := self._quick_fill(residual)) and not self._is_dominated(
            greedy_fill, 0
        ):
            yield greedy_fill

        sizes = list(_iter_set_bits_descending(items.sizes & (2 << residual) - 1))[::-1]
        sums = [1]
        for size in sizes:
            sums.append(
                _extend_subset_sums(
                    sums[-1], size, min(items.counts[size], residual // size)
                )
                & (2 << residual) - 1
            )
        self._steps -= len(sizes)
        for total in _iter_set_bits_descending(sums[-1]):
            if residual - total > max_waste:
                return
            for subset in self._subsets(sizes, sums, total):
                already_tried = total == residual and (
                    len(subset) == 2 or subset == greedy_fill
                )
                if not already_tried and not self._is_dominated(
                    subset, residual - total
                ):
                    yield subset

    def _exact_pairs(self, residual: int) -> Iterator[Bin]:
        """Yield pairs that sum to `residual`, most balanced first to save small items for gaps that need them."""
        items = self._stock
        for smaller in _iter_set_bits_descending(
            items.sizes
            & items.mirrored >> self._capacity - residual
            & (2 << residual // 2) - 1
        ):
            self._steps -= 1
            if 2 * smaller < residual or items.counts[smaller] > 1:
                yield residual - smaller, smaller

    def _quick_fill(self, residual: int) -> Bin:
        """Greedily find an exact fit for `residual`, or return () on failure.

        Repeatedly select the largest item that leaves space for two more, until a pair fills the remainder exactly.
        """
        items, selected, pair = self._stock, [], ()
        min_pair_size = 2 * ((items.sizes & -items.sizes).bit_length() - 1)
        while not pair and (
            candidates := items.sizes & (2 << max(0, residual - min_pair_size)) - 1
        ):
            self._steps -= 1
            selected.append(candidates.bit_length() - 1)
            items.change(selected[-1:], -1)
            residual -= selected[-1]
            pair = next(self._exact_pairs(residual), ())
        items.change(selected, +1)
        return tuple(sorted([*selected, *pair], reverse=True)) if pair else ()

    def _subsets(self, sizes: list[int], sums: list[int], total: int) -> Iterator[Bin]:
        """Yield subsets summing to `total`, larger items first. `sums[i]` is the subset-sum bitset for `sizes[:i]`."""
        stack = [(len(sizes), total, ())]
        while stack and self._steps > 0:
            self._steps -= 1
            n_usable, remainder, selected = stack.pop()
            if not remainder:
                yield selected
                continue
            size_index = bisect_right(sizes, remainder, hi=n_usable) - 1
            size = sizes[size_index]
            for count in range(min(self._stock.counts[size], remainder // size) + 1):
                if sums[size_index] >> remainder - count * size & 1:
                    stack.append(
                        (
                            size_index,
                            remainder - count * size,
                            selected + (size,) * count,
                        )
                    )

    def _is_dominated(self, subset: Bin, slack: int) -> bool:
        """Check whether an item outside `subset` can be added to it, replace a smaller item, or replace several."""
        excluded_sizes = self._stock.sizes
        subset_sums = 1
        multi_item_sums = 0
        for size, count in Counter(subset).items():
            if count == self._stock.counts[size]:
                excluded_sizes ^= 1 << size
        for size in subset:
            multi_item_sums |= (subset_sums ^ 1) << size
            subset_sums |= subset_sums << size
        improving_sizes = (
            _extend_subset_sums(subset_sums << 1, 1, slack - 1) if slack else 0
        )
        return bool(excluded_sizes & (multi_item_sums | improving_sizes))


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        yield (highest := bits.bit_length() - 1)
        bits ^= 1 << highest


def _extend_subset_sums(sums: int, size: int, count: int) -> int:
    """Extend the subset-sum bitset `sums` with 0 to `count` items of the given `size`."""
    group_size = 1
    while count > 0:
        sums |= sums << size * min(group_size, count)
        count = count - group_size
        group_size = 2 * group_size
    return sums
