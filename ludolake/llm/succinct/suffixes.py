"""Suffix array construction for a collection of strings, using prefix doubling."""

import numpy as np

from ludolake.llm.arrays import bit_width, run_start_mask, sort_order


def add_terminators(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the terminator 0 to each string. All symbols must be positive."""
    return np.insert(symbols, offsets[1:], 0)


def build_suffix_array(
    text: np.ndarray, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return the suffix array of a text produced by :func:`add_terminators`.

    A suffix ends at its string's terminator, and equal suffixes stay in text order. If ``groups``
    is given (one id per position), suffixes are sorted by group first. The first pass sorts by as
    many symbols as fit in a machine word; each later pass doubles that prefix length for the
    suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(bit_width(text), 1)
    keys = np.zeros(size, np.int64) if groups is None else groups.astype(np.int64)
    prefix_length = max((63 - size.bit_length() - bit_width(keys)) // symbol_bits, 1)
    padded = np.concatenate([text, np.zeros(prefix_length, text.dtype)])
    in_string = np.ones(size, bool)
    for offset in range(prefix_length):
        symbols = padded[offset : offset + size] * in_string
        keys <<= symbol_bits
        keys |= symbols
        in_string = symbols != 0

    order = sort_order(keys)
    is_bucket_start = run_start_mask(keys[order]) | ~in_string[order]
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    suffixes = order
    while True:
        rank[suffixes] = np.maximum.accumulate(rows * is_bucket_start)
        tied = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if not len(tied):
            return order
        rows, suffixes = rows[tied], suffixes[tied]
        bucket_ids = np.cumsum(is_bucket_start[tied])
        next_rank = rank[suffixes + prefix_length]
        refined_order = sort_order(bucket_ids, next_rank)
        order[rows] = suffixes = suffixes[refined_order]
        is_bucket_start = run_start_mask(bucket_ids, next_rank[refined_order])
        prefix_length *= 2
