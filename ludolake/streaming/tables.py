"""Append and upsert tables for micro-batches, with a write cost that scales with the batch size.

Each batch writes a ``batch=N`` segment. These are periodically compacted into a ``merged=A-B``
segment, along with the latest merged segments that are not much larger. This keeps both the number
of segments to read and the number of rewrites per row logarithmic. Merged segments are bucketed by
key, so that a batch can look up its keys without a full scan.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructField, StructType

from ludolake.operators.picks import last_per_key
from ludolake.schemas import LONG
from ludolake.sources import files
from ludolake.sources.lake import Lake
from ludolake.sources.tables import Table

BATCH_COLUMN = "batch"
BATCHES_PER_COMPACTION = 32

# A merged segment's bucket count is a power of two, chosen to keep each bucket below this size.
BUCKET_BYTES = 64 * 2**20
MIN_BUCKETS = 16
MAX_BUCKETS = 2**16

_SEGMENT_FOLDER_PATTERN = re.compile(r"(?:batch=|merged=(\d+)-)(\d+)")


@dataclass(frozen=True)
class _Segment:
    """A committed folder with batches ``first`` to ``last``. Single batches are not bucketed."""

    path: str
    first: int
    last: int
    size_bytes: int
    buckets: int


class AppendTable:
    """An append table that tags each row with its ``batch``. Replaying a batch overwrites it."""

    def __init__(
        self,
        lake: Lake,
        layer: str,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        self._spark = lake.spark
        self._name = name
        self._path = lake.path(layer, name)
        self._columns = schema.names
        self._keys = list(keys)
        self._schema = StructType([*schema.fields, StructField(BATCH_COLUMN, LONG)])
        self._batches_per_compaction = batches_per_compaction
        self._own_folders: set[str] = set()

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.select(
            *self._columns, lit(batch_id).cast(LONG).alias(BATCH_COLUMN)
        )
        self._new_folder(f"{BATCH_COLUMN}={batch_id}").write(batch_df)
        # Never compact the current batch, because it may be replayed.
        self._compact(self._segments(before=batch_id))

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the current batch."""
        return self._scan([files.join(self._path, f"{BATCH_COLUMN}={batch_id}")]).drop(
            BATCH_COLUMN
        )

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest state, or the state before the current batch, optionally by key."""
        segments = self._segments(before)
        if keys_of is None:
            df = self._scan([segment.path for segment in segments])
        else:
            keys_df = keys_of.select(*self._keys).distinct()
            pruned_df = self._scan(self._bucket_paths(segments, keys_df))
            key = struct(*self._keys)
            df = pruned_df.join(
                keys_df.select(key.alias("_key")), key == col("_key"), "semi"
            )
        return self._reduced(df) if len(segments) > 1 else df

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Merge rows read from multiple segments. Append tables keep every row."""
        return df

    def _compact(self, segments: list[_Segment]) -> None:
        """Compact single-batch segments once they are too many or too large to scan per lookup."""
        merged = [segment for segment in segments if segment.buckets]
        pending = segments[len(merged) :]
        size = sum(segment.size_bytes for segment in pending)
        if len(pending) < self._batches_per_compaction and not (
            self._keys and size > BUCKET_BYTES
        ):
            return
        while merged and merged[-1].size_bytes <= 2 * size:
            pending.insert(0, merged.pop())
            size += pending[0].size_bytes

        target_buckets = max(1 << (size // BUCKET_BYTES).bit_length(), MIN_BUCKETS)
        num_buckets = min(target_buckets, MAX_BUCKETS) if self._keys else 1
        df = self._reduced(self._scan([segment.path for segment in pending]))
        df = df.withColumn("bucket", self._bucket(num_buckets))
        self._new_folder(f"merged={pending[0].first}-{pending[-1].last}").write(
            df.hint("rebalance", "bucket") if self._keys else df,
            str(num_buckets),
            ["bucket"],
        )
        # Segments from earlier runs are skipped, not deleted: a reader may still reference them.
        for path in self._own_folders.intersection(segment.path for segment in pending):
            fs, hadoop_path = files.resolve_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._own_folders.remove(path)

    def _segments(self, before: int | None) -> list[_Segment]:
        """List the widest committed segments that cover each batch exactly once, oldest first."""
        matches = filter(
            None,
            map(
                _SEGMENT_FOLDER_PATTERN.fullmatch,
                files.list_entry_names(self._spark, self._path),
            ),
        )
        batch_ranges = [
            (int(match[2]), -int(match[1] or match[2]), match[0]) for match in matches
        ]
        segments = []
        end = math.inf if before is None else before
        for last, negated_first, name in sorted(batch_ranges, reverse=True):
            path = files.join(self._path, name)
            if last < end and (
                manifest := Table(self._spark, self._name, path).manifest()
            ):
                end = -negated_first
                num_buckets = int(manifest.stamp or 0)
                segments.insert(
                    0, _Segment(path, end, last, manifest.size_bytes, num_buckets)
                )
        return segments

    def _bucket_paths(
        self, segments: Sequence[_Segment], keys_df: DataFrame
    ) -> list[str]:
        paths = [segment.path for segment in segments if not segment.buckets]
        if merged := [segment for segment in segments if segment.buckets]:
            bucket_ids = keys_df.select(self._bucket(MAX_BUCKETS)).distinct().collect()
            for segment in merged:
                names = {
                    f"bucket={bucket % segment.buckets}" for (bucket,) in bucket_ids
                }
                names.intersection_update(
                    files.list_entry_names(self._spark, segment.path)
                )
                paths += [files.join(segment.path, name) for name in sorted(names)]
        return paths

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self._keys), lit(num_buckets)) if self._keys else lit(0)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*nulls).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _new_folder(self, name: str) -> Table:
        folder = Table(self._spark, self._name, files.join(self._path, name))
        self._own_folders.add(folder.path)
        return folder


class UpsertTable(AppendTable):
    """A table that keeps the row with the highest ``order`` per key, by default the last written.

    Each batch appends only its changed rows, at most one per key. Segments are merged on read.
    """

    def __init__(
        self,
        lake: Lake,
        layer: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (BATCH_COLUMN,),
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        super().__init__(lake, layer, name, schema, keys, batches_per_compaction)
        self._order = list(order)

    upsert = AppendTable.append

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, keys_of).drop(BATCH_COLUMN)

    def _reduced(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._keys, self._order)
