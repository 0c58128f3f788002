"""Vectorised text operations on an Arrow batch's byte buffer, avoiding per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ludolake.llm.arrays import (
    mix,
    lengths_to_offsets,
    expand_ranges,
    slice_by_size,
    segment_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Gather in chunks of this size to limit memory, since each byte needs an 8-byte index.
_GATHER_BYTES = 2**16


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Extract spans of ``data`` as separate strings."""
        data = np.empty(lengths.sum(), np.uint8)
        write_offset = 0
        for chunk in slice_by_size(lengths, _GATHER_BYTES):
            indices = expand_ranges(starts[chunk], lengths[chunk])
            data[write_offset : write_offset + len(indices)] = self.data[indices]
            write_offset += len(indices)
        return Texts(data, lengths_to_offsets(lengths))

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Texts":
        """Return a copy with spans removed from ``rows``. Spans must be sorted and disjoint."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[expand_ranges(self.offsets[rows] + starts, ends - starts)] = False
        removed_lengths = segment_sums(
            ends - starts, np.bincount(rows, minlength=len(self))
        )
        return Texts(
            self.data[keep_mask], lengths_to_offsets(self.lengths - removed_lengths)
        )

    def words(self, separators: bytes = WHITE_SPACE) -> "Words":
        """Split each text into maximal runs of non-separator bytes."""
        table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        word_texts = Texts(self.data[in_word], lengths_to_offsets(lengths))
        return Words(word_texts, starts, np.searchsorted(starts, self.offsets))

    def octets(self) -> np.ndarray:
        """Return the eight bytes at each position of ``data`` as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each given span of ``data``. Spans must be non-empty."""
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = expand_ranges(np.zeros_like(starts), chunk_counts) << 3
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        unused_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        chunks = (
            self.octets()[np.repeat(starts, chunk_counts) + chunk_offsets]
            << unused_bits
        )
        return segment_sums(
            mix(mix(chunks) + remaining_bytes.view(np.uint64)).view(np.int64),
            chunk_counts,
        ).view(np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text i has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    spelled: Texts
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.spelled.hashes(self.spelled.offsets[:-1], self.spelled.lengths)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.spelled.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def text_slices(strings: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each, to bound a task's memory use."""
    return slice_by_size(Texts.of(strings).lengths + 1, max_bytes)


def text_blocks(batches: Iterator[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split each batch of a column into blocks using :func:`text_slices`."""
    for strings in batches:
        for rows in text_slices(strings, max_bytes):
            yield strings[rows]


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
