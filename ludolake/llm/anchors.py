"""Split texts into chunks so that identical byte windows always get the same anchor.

Implements the mod-minimizer of Groot Koerkamp and Pibiri (2024). A window's seed is its 7- or
8-byte substring with the smallest hash. Its anchor is the longer substring that starts with the
seed, or ends with it if the seed is in the window's second half. Both depend only on the window's
bytes. Consecutive windows usually share an anchor, and those that do form one chunk.
"""

from dataclasses import dataclass

import numpy as np

from ludolake.llm.arrays import expand_ranges, run_start_mask, slice_by_size
from ludolake.llm.texts import Texts

MIN_WINDOW = 8

_STRIDE_BITS = 16
_SLICE_BYTES = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchoredChunks:
    """Parallel arrays of each chunk's source row, start offset, length and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_at_anchors(texts: Texts, window: int) -> AnchoredChunks:
    """Split texts so that each span of ``window`` bytes is contained in exactly one chunk.

    Texts are processed in batches because the intermediate arrays are many times the input size.
    """
    results = [np.empty((4, 0), np.int64)]
    for batch in slice_by_size(texts.lengths, _SLICE_BYTES):
        offsets = texts.offsets[batch.start : batch.stop + 1]
        chunks = _split_batch(
            Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]), window
        )
        results.append(
            (batch.start + chunks.rows, chunks.starts, chunks.lengths, chunks.anchors)
        )
    return AnchoredChunks(*map(np.concatenate, zip(*results, strict=True)))


def _split_batch(texts: Texts, window: int) -> AnchoredChunks:
    seed_length = 7 + window % 2
    half_width = (window - seed_length + 1) // 2
    octets = texts.octets()
    crosses_boundary = np.zeros(len(octets), bool)
    tail_lengths = np.minimum(texts.lengths, window - 1)
    crosses_boundary[expand_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
        True
    )

    num_windows = max(len(octets) - window + 1, 0)
    stride = 1 << _STRIDE_BITS
    run_starts, anchor_positions = [], []
    for start in range(0, num_windows, stride):
        stop = min(start + stride, num_windows)
        seed_positions = _sliding_argmin(
            octets[start : stop + 2 * half_width - 1]
            << np.uint64(64 - 8 * seed_length),
            2 * half_width,
        )
        window_anchors = (
            start
            + seed_positions
            - half_width * (seed_positions - np.arange(stop - start) >= half_width)
        )
        window_anchors[crosses_boundary[start:stop]] = -1
        changes = np.flatnonzero(run_start_mask(window_anchors))
        run_starts.append(start + changes)
        anchor_positions.append(window_anchors[changes])
    run_starts = np.concatenate([*run_starts, [num_windows]])
    anchor_positions = np.concatenate([*anchor_positions, [-2]])
    changes = run_start_mask(anchor_positions)
    run_starts = run_starts[changes]
    anchor_positions = anchor_positions[changes]

    valid_runs = np.flatnonzero(anchor_positions >= 0)
    rows = np.searchsorted(texts.offsets, run_starts[valid_runs], "right") - 1
    hashes = texts.hashes(
        anchor_positions[valid_runs], np.full(len(valid_runs), half_width + seed_length)
    )
    return AnchoredChunks(
        rows,
        run_starts[valid_runs] - texts.offsets[rows],
        run_starts[valid_runs + 1] - run_starts[valid_runs] + window - 1,
        (hashes >> np.uint64(1)).view(np.int64),
    )


def _sliding_argmin(seeds: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of ``width`` seeds."""
    index_mask = np.uint64((1 << 32) - 1)
    keys = (seeds ^ seeds >> np.uint64(32)) * _HASH_MULTIPLIER & ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & index_mask).view(np.int64)
