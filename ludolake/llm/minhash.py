"""Shingle sets and their b-bit MinHash signatures (Li and Koenig, 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count

from ludolake.llm.arrays import mix, lengths_to_offsets, expand_ranges, run_start_mask
from ludolake.llm.texts import Texts, lists, make_struct_array, text_blocks

BLOCK_BYTES = 2 * 2**20
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHasher:
    """Computes ``bands * rows`` MinHash values per set; the signature keeps their low ``bits``.

    With the defaults, two sets collide in at least one LSH band with probability 0.99994 at
    Jaccard similarity 0.8, and 0.9999997 at 0.85. A signature takes 48 bytes.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows, self.bits) < 1
            or self.minima % 64
        ):
            raise ValueError(
                "all sizes must be positive, and bands times rows a multiple of 64"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def shingles(self, text: Column) -> Column:
        """Return a text's shingle set as sorted 64-bit hashes.

        Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """

        @arrow_udf("array<long>")
        def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in text_blocks(batches, BLOCK_BYTES):
                shingle_sets = self._sets(block)
                yield lists(
                    np.concatenate(shingle_sets),
                    np.array([len(shingles) for shingles in shingle_sets]),
                )

        return compute_shingles(text)

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's ``size``, ``digest``, ``bands`` and ``signature``."""

        @arrow_udf("size long, digest binary, bands array<long>, signature array<long>")
        def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in text_blocks(batches, BLOCK_BYTES):
                shingle_sets = self._sets(block)
                minhashes = self._minima(shingle_sets)
                yield make_struct_array(
                    size=np.array([len(shingles) for shingles in shingle_sets]),
                    digest=pa.array(
                        [
                            blake2b(shingles, digest_size=16).digest()
                            for shingles in shingle_sets
                        ]
                    ),
                    bands=_rows_as_lists(self._band_keys(minhashes)),
                    signature=_rows_as_lists(self._bit_planes(minhashes)),
                )

        return compute_sketch(text)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for low-bit collisions."""
        words_per_plane = self.minima // 64

        def count_mismatches(word_index: int) -> Column:
            indices = range(word_index, words_per_plane * self.bits, words_per_plane)
            plane_diffs = [left[index].bitwiseXOR(right[index]) for index in indices]
            return bit_count(reduce(lambda acc, diff: acc.bitwiseOR(diff), plane_diffs))

        match_rate = (
            1 - sum(map(count_mismatches, range(words_per_plane))) / self.minima
        )
        return (match_rate - self._chance) / (1 - self._chance)

    def standard_error(self, similarity: float) -> float:
        """Return the standard error of the estimate at the given true Jaccard similarity."""
        match_prob = self._chance + (1 - self._chance) * similarity
        return math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - self._chance
        )

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def _sets(self, block: pa.Array) -> list[np.ndarray]:
        words = Texts.of(block).lower().words()
        word_hashes = words.hashes()
        widths = np.minimum(words.counts, self.shingle_words)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = expand_ranges(words.offsets[:-1], shingle_counts)
        widths = np.repeat(widths, shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix(
                shingles
                + word_hashes.take(starts + offset, mode="clip") * (offset < widths)
            )
        sorted_shingles = map(
            np.sort,
            np.split(shingles.view(np.int64), lengths_to_offsets(shingle_counts)[1:-1]),
        )
        return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum of each set under each 32-bit permutation x -> a * x + b."""
        coefficients = mix(
            mix(np.array([self.seed])) + np.arange(2 * self.minima, dtype=np.uint64)
        )
        multipliers, increments = coefficients.astype(np.uint32).reshape(2, -1)
        multipliers |= 1
        minhashes = np.full((len(shingle_sets), self.minima), 2**32 - 1, np.uint32)
        for set_minhashes, shingles in zip(minhashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                batch = shingles[start : start + SHINGLES_PER_STEP].astype(np.uint32)
                permuted = batch[:, None] * multipliers
                permuted += increments
                np.minimum(set_minhashes, permuted.min(axis=0), out=set_minhashes)
        return minhashes

    def _band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        keys = mix(np.arange(self.bands))
        for row in range(self.rows):
            keys = mix(keys + minhashes[:, row :: self.rows])
        return keys

    def _bit_planes(self, minhashes: np.ndarray) -> np.ndarray:
        planes = [np.packbits(minhashes >> bit & 1, axis=1) for bit in range(self.bits)]
        return np.hstack(planes).view("<u8")


def _rows_as_lists(matrix: np.ndarray) -> pa.Array:
    return lists(matrix.ravel().view(np.int64), np.full(len(matrix), matrix.shape[1]))
