"""Bit vectors with rank and select, and Elias-Fano sequences. All queries are vectorized."""

from dataclasses import dataclass

import numpy as np

from ludolake.llm.arrays import lengths_to_offsets

_ONE = np.uint64(1)
_BITS_BELOW = (_ONE << np.arange(64, dtype=np.uint64)) - _ONE

# Select lookup table: row b, column k holds the position of the k-th set bit of byte b.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").ravel()


def _pack_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one trailing zero byte."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(8 - len(packed) % 8, np.uint8)]).view("<u8")


class BitVector:
    """A bit vector stored as 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        return cls(_pack_words(bits))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self.words[word_idx] & _BITS_BELOW[positions & 63]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word_idx = np.searchsorted(self._before, ranks, "right") - 1
        bits = self.words[word_idx]
        remaining = (ranks - self._before[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            low_count = np.bitwise_count(bits & _BITS_BELOW[half_width])
            in_high_half = (remaining >= low_count).view(np.uint8)
            remaining -= low_count * in_high_half
            bit_offset += half_width * in_high_half
            bits >>= half_width * in_high_half
        byte = bits.view(np.int64) & 255
        return (word_idx << 6) + bit_offset + _SELECT_IN_BYTE[byte << 3 | remaining]


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence encoded in about 2 + log2(largest / count) bits per value.

    The low ``width`` bits of the values are packed contiguously. The high parts are unary-coded:
    value i sets bit ``high + i``, so the zero bits delimit buckets with the same high part.
    """

    count: int
    largest: int
    width: int
    low: np.ndarray
    high: BitVector

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        count = len(values)
        largest = int(values.max(initial=0))
        width = max((largest // max(count, 1)).bit_length() - 1, 0)
        low = np.zeros((count + 64, width), bool)
        for bit in range(width):
            low[:count, bit] = values >> bit & 1
        high = np.zeros((largest >> width) + count + 1, bool)
        high[(values >> width) + np.arange(count)] = True
        return cls(count, largest, width, _pack_words(low.ravel()), BitVector.of(high))

    def to_arrays(self) -> list[np.ndarray]:
        header = np.array([self.count, self.largest, self.width], "<u8")
        return [header, self.low, self.high.words]

    @classmethod
    def from_arrays(
        cls, header: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "EliasFano":
        """Deserialize the output of :meth:`to_arrays` without copying."""
        return cls(
            *header.view("<u8").tolist(), low.view("<u8"), BitVector(high.view("<u8"))
        )

    def get(self, indices: np.ndarray) -> np.ndarray:
        return (self.high.select(indices) - indices) << self.width | self._low_bits(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        delimiters = BitVector(~self.high.words)
        exceeds_max = targets > self.largest
        high = np.minimum(targets, self.largest) >> self.width
        low = targets & ((1 << self.width) - 1)
        bucket_end = delimiters.select(high) - high
        left = np.where(
            high > 0, delimiters.select(np.maximum(high - 1, 0)) - high + 1, 0
        )
        left[exceeds_max] = self.count
        right = bucket_end
        is_exact = np.zeros(len(targets), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            diff = self._low_bits(mid) - low[active]
            is_exact[active[diff == 0]] = True
            below_target = diff < 0
            left[active[below_target]] = mid[below_target] + 1
            right[active[~below_target]] = mid[~below_target]
            active = active[left[active] < right[active]]
        return left, is_exact

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros_like(indices)
        bit_offset = indices * self.width
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        combined = self.low[word_idx] >> shift | self.low[word_idx + 1] << _ONE << (
            np.uint64(63) - shift
        )
        return (combined & _BITS_BELOW[self.width]).view(np.int64)
