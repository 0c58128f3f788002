"""A run-length BWT index (r-index) over byte strings, used to compute matching statistics.

See Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018), and
Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ludolake.llm.arrays import lengths_to_offsets, run_start_mask, sort_order
from ludolake.llm.succinct.bits import BitVector
from ludolake.llm.succinct.suffixes import build_suffix_array, add_terminators
from ludolake.llm.texts import Texts

_ALPHABET = 257


class RunIndex:
    """A run-length Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

    ``groups`` assigns each string a group id, ascending from 0. Each group has its own row range,
    so one instance holds many small indexes that are built and searched in the same vectorised
    operations.
    """

    def __init__(self, strings: Texts, groups: np.ndarray):
        text = add_terminators(strings.data.astype(np.int16) + 1, strings.offsets)
        row_groups = np.repeat(groups, strings.lengths + 1)
        suffix_array = build_suffix_array(text, row_groups)
        bwt = text[suffix_array - 1]
        is_run_start = run_start_mask(row_groups, bwt)
        self._text = text
        self._group_start = lengths_to_offsets(np.bincount(row_groups))
        self._run_heads = BitVector.of(is_run_start)
        self._run_start = np.append(np.flatnonzero(is_run_start), len(text))
        first_rows = self._run_start[:-1]
        last_rows = self._run_start[1:] - 1
        self._symbol = bwt[first_rows]
        self._samples = np.stack([suffix_array[first_rows], suffix_array[last_rows]])

        symbol_keys = row_groups[first_rows] * _ALPHABET + self._symbol
        self._by_letter = sort_order(symbol_keys)
        sorted_starts = first_rows[self._by_letter]
        self._letter_keys = (
            symbol_keys[self._by_letter] * len(self._text) + sorted_starts
        )
        self._jump = np.empty(len(first_rows), np.int64)
        run_lengths = np.diff(self._run_start)[self._by_letter]
        self._jump[self._by_letter] = (
            lengths_to_offsets(run_lengths)[:-1] - sorted_starts
        )

    @property
    def runs(self) -> int:
        return len(self._symbol)

    def matching_statistics(self, queries: Texts, groups: np.ndarray) -> np.ndarray:
        """Return the longest match length starting at each query byte, within the query's group.

        All queries are scanned together from right to left. Each tracks a BWT row whose suffix
        matches the bytes already scanned, and advances using the last-to-first (LF) mapping.
        """
        statistics = np.zeros(len(queries.data), np.int32)
        longest_first = np.argsort(-queries.lengths, kind="stable")
        groups = groups[longest_first]
        cursors = queries.offsets[1:][longest_first]
        rows = self._group_start[groups]
        match_lengths = np.zeros(len(groups), np.int64)
        max_length = int(queries.lengths.max(initial=0))
        query_windows = _lookahead_view(queries.data.astype(np.int16) + 1, max_length)
        text_windows = _lookahead_view(self._text, max_length)
        for n_active in len(groups) - np.cumsum(np.bincount(queries.lengths))[:-1]:
            cursors = cursors[:n_active] - 1
            rows = rows[:n_active]
            match_lengths = match_lengths[:n_active]
            run_ids = self._run_heads.rank(rows + 1) - 1
            symbols = query_windows[:, 0][cursors]
            lf_offsets = self._jump[run_ids]
            if len(mismatches := np.flatnonzero(self._symbol[run_ids] != symbols)):
                symbol_keys = groups[mismatches] * _ALPHABET + symbols[mismatches]
                rows[mismatches], lf_offsets[mismatches], match_lengths[mismatches] = (
                    self._step_aside(
                        symbol_keys,
                        rows[mismatches],
                        match_lengths[mismatches],
                        text_windows,
                        query_windows[cursors[mismatches] + 1],
                    )
                )
            rows += lf_offsets
            match_lengths += 1
            statistics[cursors] = match_lengths
        return statistics

    def _step_aside(
        self,
        symbol_keys: np.ndarray,
        rows: np.ndarray,
        match_lengths: np.ndarray,
        text_windows: np.ndarray,
        query_windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Resolve mismatches by moving to the previous or next run of the required symbol.

        The samples at the nearest ends of the two runs determine which has the longest common
        prefix (LCP) with ``query_windows``. Returns the new rows, LF offsets and match lengths.
        If the symbol is absent from the group, the row is unchanged and the match length is -1.
        """
        size = len(self._text)
        query_indices = np.arange(len(rows))
        above = np.array([[1], [0]])
        key_indices = self._letter_keys.searchsorted(symbol_keys * size + rows) - above
        candidate_runs = self._by_letter.take(key_indices, mode="clip")
        width = match_lengths.max() + 1
        is_mismatch = (
            text_windows[:, :width][self._samples[above, candidate_runs]]
            != query_windows[:, :width]
        )
        is_mismatch[:, query_indices, match_lengths] = True
        run_exists = (
            self._letter_keys.take(key_indices, mode="clip") // size == symbol_keys
        )
        lcp = np.where(run_exists, is_mismatch.argmax(axis=2), -1)
        best_side = lcp.argmax(axis=0)
        run_ids = candidate_runs[best_side, query_indices]
        lcp = lcp[best_side, query_indices]
        is_above = 1 - best_side
        new_rows = np.where(
            lcp < 0, rows, self._run_start[run_ids + is_above] - is_above
        )
        return new_rows, self._jump[run_ids] * (lcp >= 0), lcp


def _lookahead_view(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-padded sliding window view of each symbol and the next ``width`` symbols."""
    padding = np.zeros(width + 1, symbols.dtype)
    return sliding_window_view(np.concatenate([symbols, padding]), width + 1)
