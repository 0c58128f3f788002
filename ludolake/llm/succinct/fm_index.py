"""An FM-index over word ids (Ferragina and Manzini, 2000)."""

import numpy as np

from ludolake.llm.arrays import bit_width, lengths_to_offsets, runs
from ludolake.llm.succinct.bits import BitVector
from ludolake.llm.succinct.suffixes import build_suffix_array


class WaveletTree:
    """Rank and access queries over a sequence, using one bit vector per symbol bit.

    Each level's nodes are stored contiguously, all left children before all right children (the
    "wavelet matrix" layout), so descending a level takes one rank query and no pointers.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(bit_width(symbols))):
            is_right = (symbols >> bit & 1).astype(bool)
            left_idx = np.flatnonzero(~is_right)
            right_idx = np.flatnonzero(is_right)
            self._levels.append((bit, BitVector.of(is_right), len(left_idx)))
            symbols = symbols[np.concatenate([left_idx, right_idx])]
        starts, _ = runs(symbols)
        self._leaf_start = np.zeros(int(symbols.max()) + 1, np.int64)
        self._leaf_start[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level, num_left in self._levels:
            right_rank = level.rank(positions)
            positions = np.where(
                symbols >> bit & 1, num_left + right_rank, positions - right_rank
            )
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for _, level, num_left in self._levels:
            is_right = level.get(positions)
            right_rank = level.rank(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(
                is_right, num_left + right_rank, positions - right_rank
            )
        return symbols, positions - self._leaf_start[symbols]


class FmIndex:
    """The Burrows-Wheeler transform of a sentinel-terminated text, with a sampled suffix array.

    Every ``sample_rate``-th position is sampled, as is the start of every string.
    """

    def __init__(self, text: np.ndarray, sample_rate: int):
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_sampled = (suffix_array % sample_rate == 0) | (bwt == 0)
        self._size = len(text)
        self._transform = WaveletTree(bwt)
        self._first_row = lengths_to_offsets(np.bincount(text))
        self._sampled = BitVector.of(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first matching row and match count, using backward search.

        A pattern is a non-empty span of ``symbols``, where 0 denotes an out-of-vocabulary symbol.
        """
        lo = np.zeros(len(starts), np.int64)
        hi = np.full(len(starts), self._size)
        active, match_length = np.arange(len(starts)), 0
        while len(active):
            match_length += 1
            symbol = symbols[starts[active] + lengths[active] - match_length]
            hi[active[symbol == 0]] = lo[active[symbol == 0]]
            active = active[symbol > 0]
            symbol = symbol[symbol > 0]
            for bound in (lo, hi):
                bound[active] = self._first_row[symbol] + self._transform.rank(
                    symbol, bound[active]
                )
            active = active[
                (lo[active] < hi[active]) & (lengths[active] > match_length)
            ]
        return lo, hi - lo

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
