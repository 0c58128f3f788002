"""Shuffle large numbers of tiny records as one compressed packet per block and destination.

Shuffling one row per token would take several times the size of the text and need an extra sort.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ludolake.llm.arrays import bit_width, runs, sort_order


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns, storing each as byte planes at its minimum byte width."""
    header, planes = [len(columns)], []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8").view("<u8")
        width = (bit_width(values) + 7) // 8
        header += [len(values), width]
        planes += [
            plane.tobytes() for plane in values.view(np.uint8).reshape(-1, 8).T[:width]
        ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        8 * len(header) + sum(map(len, planes))
    )
    parts = [np.array(header, "<i8").tobytes(), *planes]
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(part) + compressor.flush(flush_mode) for part in parts
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packet: bytes) -> list[np.ndarray]:
    """Decode a packet created by :func:`pack` into 64-bit integer columns."""
    raw = np.frombuffer(zstandard.decompress(packet), np.uint8)
    offset = 8 + 16 * int(raw[:8].view("<i8")[0])
    columns = []
    for length, width in raw[8:offset].view("<i8").reshape(-1, 2).tolist():
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            value_bytes[:, plane] = raw[offset : offset + length]
            offset += length
        columns.append(value_bytes.view("<i8").ravel())
    return columns


def unpack_all(packets: Iterable[bytes]) -> list[np.ndarray]:
    """Unpack multiple packets and concatenate their corresponding columns."""
    return [np.concatenate(parts) for parts in zip(*map(unpack, packets), strict=True)]


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each destination with the indices of its records, in their original order."""
    order = sort_order(destinations)
    for start, length in zip(*runs(destinations[order]), strict=True):
        yield int(destinations[order[start]]), order[start : start + length]


def shuffle_packets(packets: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key`` so a destination's packets are contiguous in one task."""
    return packets.repartition(key).sortWithinPartitions(key)


def iter_packet_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[dict]]]:
    """Group consecutive rows of a shuffled partition by their destination ``key``."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
    )
