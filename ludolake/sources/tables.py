"""Parquet tables whose writes are committed by creating a manifest file."""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ludolake.sources import files

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"


class TableError(RuntimeError):
    """A table is missing, partially written or does not meet its reader's requirements."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for a committed write. ``stamp`` is the input version it was built from."""

    table: str
    rows: int
    size_bytes: int
    schema: dict
    stamp: str
    version: int


def require_columns(
    table_name: str,
    stored_schema: StructType,
    expected_schema: StructType,
    optional: Sequence[str] = (),
) -> None:
    """Raise if a required column is missing, since Spark would read it as all nulls."""
    missing = [
        name
        for name in expected_schema.names
        if name not in (*stored_schema.names, *optional)
    ]
    if missing:
        raise TableError(f"{table_name} lacks the columns {', '.join(missing)}")


@dataclass(frozen=True)
class Table:
    """A plain folder of Parquet files that is fully overwritten on each write."""

    spark: SparkSession
    name: str
    path: str

    def write(
        self,
        df: DataFrame,
        input_version: str = "",
        partition_by: Sequence[str] = (),
        version: int = 1,
    ) -> Manifest:
        """Overwrite the table, counting the rows in the same job that writes them."""
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *partition_by
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )
        manifest = Manifest(
            table=self.name,
            rows=observation.get["rows"],
            size_bytes=self._data_size(),
            schema=df.schema.jsonValue(),
            stamp=input_version,
            version=version,
        )
        files.create_text(self.spark, self._manifest_path, json.dumps(asdict(manifest)))
        log.info(
            "wrote %s: %d rows, %d bytes", self.name, manifest.rows, manifest.size_bytes
        )
        return manifest

    def replace(self, df: DataFrame, input_version: str = "") -> Manifest:
        """Like :meth:`write`, but the table stays readable, so ``df`` may be derived from it.

        The data is written to a staging folder, which is then swapped with the table's folder.
        """
        self.recover()
        staging, backup = self._side_paths
        manifest = Table(self.spark, self.name, staging).write(df, input_version)
        for source, target in (
            (self.path, backup),
            (staging, self.path),
            (backup, staging),
        ):
            files.move_if_target_absent(self.spark, source, target)
        return manifest

    def recover(self) -> None:
        """Roll back or complete a :meth:`replace` that was interrupted during the folder swap."""
        staging, backup = self._side_paths
        for target in (self.path, staging):
            files.move_if_target_absent(self.spark, backup, target)

    def manifest(self) -> Manifest | None:
        """Return the latest manifest, or None if the table is missing or partially written."""
        text = files.read_text(self.spark, self._manifest_path)
        return None if text is None else Manifest(**json.loads(text))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table with the given schema, defaulting to the one it was written with."""
        manifest = self.manifest()
        if manifest is None:
            raise TableError(f"{self.name} is missing or half written at {self.path}")
        stored_schema = StructType.fromJson(manifest.schema)
        read_schema = stored_schema if schema is None else schema
        require_columns(self.name, stored_schema, read_schema)
        return self.spark.read.schema(read_schema).parquet(self.path)

    @property
    def _manifest_path(self) -> str:
        return files.join(self.path, MANIFEST_FILE)

    @property
    def _side_paths(self) -> list[str]:
        folder, slash, name = self.path.rpartition("/")
        return [f"{folder}{slash}_{name}.{suffix}" for suffix in ("spare", "leaving")]

    def _data_size(self) -> int:
        commit_marker = files.join(self.path, "_SUCCESS")
        return files.get_size_bytes(self.spark, self.path) - files.get_size_bytes(
            self.spark, commit_marker
        )


@dataclass(frozen=True)
class SwapTable:
    """A blue-green table that stays readable during overwrites and can be rebuilt from itself.

    Writes alternate between two folders. Each targets the inactive folder, which becomes active
    once its manifest exists, so a failed write leaves the previous version intact. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    name: str
    path: str

    def write(self, df: DataFrame, input_version: str = "") -> Manifest:
        """Overwrite the table with a new version."""
        version = self._version() + 1
        return self._folder(version).write(df, input_version, version=version)

    def manifest(self) -> Manifest | None:
        """Return the latest manifest, or None if no write has been committed."""
        committed = filter(None, (self._folder(index).manifest() for index in (0, 1)))
        return max(committed, key=lambda manifest: manifest.version, default=None)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version."""
        return self._folder(self._version()).read(schema)

    def _version(self) -> int:
        manifest = self.manifest()
        return 0 if manifest is None else manifest.version

    def _folder(self, version: int) -> Table:
        return Table(
            self.spark, self.name, files.join(self.path, ("green", "blue")[version % 2])
        )


def new_input_version() -> str:
    """Generate a unique version for input that has no identifier of its own."""
    return uuid.uuid4().hex


def get_common_input_version(tables: Sequence[Table | SwapTable]) -> str | None:
    """Return the tables' shared input version, or None if they differ or any is uncommitted."""
    manifests = [table.manifest() for table in tables]
    input_versions = {manifest.stamp if manifest else None for manifest in manifests}
    return input_versions.pop() if len(input_versions) == 1 else None
