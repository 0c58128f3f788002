"""An Elias-Fano trie of n-grams with quantised values, stored as one memory-mappable file.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ludolake.llm.arrays import lengths_to_offsets, run_start_mask
from ludolake.llm.succinct.bits import EliasFano

_ARRAYS_PER_LEVEL = 8


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth, sorted by parent and word id.

    ``pointers`` delimits the children of each parent. ``words`` is made monotone by offsetting each
    parent's children by the last entry before them. A node's value is ``codebook[code]``.
    """

    pointers: EliasFano
    words: EliasFano
    codes: np.ndarray
    codebook: np.ndarray

    @classmethod
    def of(
        cls,
        child_counts: np.ndarray,
        word_ids: np.ndarray,
        values: np.ndarray,
        bits: int,
    ) -> "Level":
        """Build a level from per-parent ``child_counts``, any of which may be 0."""
        pointers = lengths_to_offsets(child_counts)
        has_children = child_counts > 0
        bases = lengths_to_offsets(word_ids[pointers[1:][has_children] - 1] + 1)[:-1]
        monotone_ids = np.repeat(bases, child_counts[has_children]) + word_ids + 1
        return cls(
            EliasFano.of(pointers), EliasFano.of(monotone_ids), *quantise(values, bits)
        )

    def find(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Search for each word relative to its parent and return the child node, or -1."""
        if not self.words.count:
            return np.full(len(parents), -1)
        is_run_start = run_start_mask(parents)
        run_ids = np.cumsum(is_run_start) - 1
        begin = self.pointers.get(parents[is_run_start])
        end = self.pointers.get(parents[is_run_start] + 1)
        bases = np.where(begin > 0, self.words.get(np.maximum(begin - 1, 0)), 0)
        nodes, is_match = self.words.successor(bases[run_ids] + word_ids + 1)
        return np.where(is_match & (nodes < end[run_ids]), nodes, -1)

    def values(self, nodes: np.ndarray) -> np.ndarray:
        return self.codebook[self.codes[nodes]]


def quantise(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantise values into equal-width bins and return the codes (up to 16 bits) and bin means."""
    n_bins = 1 << bits
    if not len(values):
        return np.zeros(0, _code_dtype(n_bins)), np.zeros(n_bins)
    scaled = (values - values.min()) * (n_bins / (np.ptp(values) or 1))
    codes = np.minimum(scaled.astype(np.int64), n_bins - 1)
    means = np.bincount(codes, values, n_bins) / np.maximum(
        np.bincount(codes, minlength=n_bins), 1
    )
    return codes.astype(_code_dtype(n_bins)), means


def _code_dtype(n_bins: int) -> str:
    return "u1" if n_bins <= 256 else "<u2"


def lookup_paths(
    levels: Sequence[Level], paths: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the node that each path reaches at each level, or -1 if there is none.

    Adjacent paths share the lookup of a common prefix, so sorted input is fastest.
    """
    nodes = np.zeros(len(paths[0]), np.int64)
    nodes_by_level = []
    for level, word_ids in zip(levels, paths, strict=True):
        active = np.flatnonzero(nodes >= 0)
        parents = nodes[active]
        word_ids = word_ids[active]
        is_run_start = run_start_mask(parents, word_ids)
        nodes = np.full(len(nodes), -1)
        nodes[active] = level.find(parents[is_run_start], word_ids[is_run_start])[
            np.cumsum(is_run_start) - 1
        ]
        nodes_by_level.append(nodes)
    return nodes_by_level


def save_trie(levels: Sequence[Level], uri: str) -> int:
    """Write the levels to ``uri`` and return the size in bytes. Idempotent across task retries."""
    arrays = [
        array.tobytes()
        for level in levels
        for array in (*level.pointers.to_arrays(), *level.words.to_arrays())
        + (level.codes, level.codebook.astype("<f8"))
    ]
    header = np.array([len(arrays), *map(len, arrays)], "<i8").tobytes()
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        size = sum(
            stream.write(part + bytes(-len(part) % 8)) for part in (header, *arrays)
        )
    filesystem.move(temp_path, path)
    return size


def open_trie(uri: str) -> list[Level]:
    """Load the levels as views of the file, memory-mapped if local and read in full otherwise."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        raw = np.frombuffer(source.read_buffer(), np.uint8)
    offset = 8 + 8 * int(raw[:8].view("<i8")[0])
    arrays = []
    for size in raw[8:offset].view("<i8").tolist():
        arrays.append(raw[offset : offset + size])
        offset += size + -size % 8
    levels = []
    for *sequences, codes, codebook in batched(arrays, _ARRAYS_PER_LEVEL):
        pointers, words = (
            EliasFano.from_arrays(*parts) for parts in batched(sequences, 3)
        )
        codebook = codebook.view("<f8")
        levels.append(
            Level(pointers, words, codes.view(_code_dtype(len(codebook))), codebook)
        )
    return levels


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
