"""Bin packing over a histogram of item lengths, so the cost depends only on the bin capacity.

A pattern is the ordered tuple of item lengths in one bin. A packing maps patterns to bin counts.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat

Pattern = tuple[int, ...]


class _UnpackedItems:
    """Sorted multiset of the lengths of items that have not been packed yet."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            self.lengths.remove(length)

    def shortest(self, count: int) -> list[int]:
        return list(islice(self._items(self.lengths[:count]), count))

    def longest(self, limit: int, count: int) -> list[int]:
        """Return up to ``count`` of the longest items with length at most ``limit``."""
        end = bisect_right(self.lengths, limit)
        return list(
            islice(self._items(self.lengths[max(end - count, 0) : end][::-1]), count)
        )

    def best_pair(self, free_space: int) -> tuple[int, int]:
        """Return the pair that best fills ``free_space``, breaking ties by the longest first item."""
        best = (0, 0)
        for first in reversed(self.lengths[: bisect_left(self.lengths, free_space)]):
            candidates = self.longest(
                min(first - (self.counts[first] == 1), free_space - first), 1
            )
            if candidates and first + candidates[0] > sum(best):
                best = (first, candidates[0])
            if sum(best) >= min(free_space, 2 * first):
                break
        return best

    def _items(self, lengths: list[int]) -> Iterator[int]:
        for length in lengths:
            yield from repeat(length, self.counts[length])


def _find_dominant_pattern(unpacked: _UnpackedItems, free_space: int) -> Pattern | None:
    """Return up to two items that provably dominate all other ways to fill ``free_space``, or None."""
    shortest = unpacked.shortest(3)
    max_items = sum(sum(shortest[: i + 1]) <= free_space for i in range(len(shortest)))
    if max_items == 0:
        return ()
    (best_single,) = unpacked.longest(free_space, 1)
    if max_items == 1 or best_single == free_space:
        return (best_single,)
    if max_items == 2:
        first, second = unpacked.best_pair(free_space)
        if best_single >= first + second:
            return (best_single,)
        if best_single == first:
            # Any other pair is dominated unless both of its items are longer than `second`.
            start = bisect_right(unpacked.lengths, second)
            longer_items = _UnpackedItems(
                {
                    length: unpacked.counts[length]
                    for length in unpacked.lengths[start:][:2]
                }
            )
            if len(pair := longer_items.shortest(2)) < 2 or sum(pair) > free_space:
                return (first, second)
    return None


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Implements the reduction from Martello and Toth, "Lower Bounds and Reduction Procedures for the
    Bin Packing Problem" (1990). A dominant bin stays dominant as items are removed, so each pattern
    is applied as many times as the item counts allow.
    """
    unpacked = _UnpackedItems(histogram)
    fixed_bins = Counter()
    for length in unpacked.lengths[::-1]:
        while unpacked.counts[length]:
            unpacked.change(length, -1)
            completion = _find_dominant_pattern(unpacked, capacity - length)
            unpacked.change(length, 1)
            if completion is None:
                break
            required_counts = Counter((length, *completion))
            num_bins = min(
                unpacked.counts[item_length] // count
                for item_length, count in required_counts.items()
            )
            fixed_bins[(length, *completion)] += num_bins
            for item_length, count in required_counts.items():
                unpacked.change(item_length, -count * num_bins)
    return fixed_bins, +unpacked.counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each item, longest first, to the bin where it leaves the least free space.

    The best bin for an item remains the best for items of the same length while they still fit, so
    all bins sharing a pattern are filled in one step.
    """
    bin_groups = [(capacity, (), sum(histogram.values()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    num_filled,
                ),
            )
            if num_filled < num_bins:
                insort(bin_groups, (free_space, pattern, num_bins - num_filled))
            remaining -= items_per_bin * num_filled
    packing = Counter()
    for _, pattern, num_bins in bin_groups:
        packing[pattern] += num_bins
    del packing[()]
    return packing


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Apply the dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)
