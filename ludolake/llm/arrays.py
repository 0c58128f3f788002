"""NumPy helpers for ragged arrays: variable-length segments concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate them in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    totals = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def bit_width(values: np.ndarray) -> int:
    """Return the number of bits needed for the largest value. Values must be non-negative."""
    return int(values.max(initial=0)).bit_length()


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return a stable lexicographic argsort of non-negative integer columns, compared left to right.

    As many columns as fit are packed into one 64-bit word with the row index, since sorting the
    packed words is several times faster than an argsort.
    """
    num_rows = len(columns[0])
    index_bits = num_rows.bit_length()
    order, remaining = None, list(columns)
    while remaining:
        keys = remaining.pop().astype(np.int64, copy=False)
        key_bits = bit_width(keys)
        while (
            remaining
            and key_bits + (next_bits := bit_width(remaining[-1])) + index_bits < 64
        ):
            keys = remaining.pop().astype(np.int64, copy=False) << key_bits | keys
            key_bits += next_bits
        if order is not None:
            keys = keys[order]
        if key_bits + index_bits < 64:
            permutation = np.sort(keys << index_bits | np.arange(num_rows)) & (
                (1 << index_bits) - 1
            )
        else:
            permutation = np.argsort(keys, kind="stable")
        order = permutation if order is None else order[permutation]
    return order


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ values >> np.uint64(31)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group, sorted by group and start."""
    order = sort_order(group_ids, starts)
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = group_ids * (int(ends.max(initial=0)) + 1)
    running_max_end = np.maximum.accumulate(group_offsets + ends) - group_offsets
    is_new_span = run_start_mask(group_ids)
    is_new_span[1:] |= starts[1:] > running_max_end[:-1]
    return (
        group_ids[is_new_span],
        starts[is_new_span],
        running_max_end[np.roll(is_new_span, -1)],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get their own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
