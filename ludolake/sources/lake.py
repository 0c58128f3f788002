"""The data lake layout: three medallion layers, saved models and streaming checkpoints."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ludolake.sources import files, scratch
from ludolake.sources.tables import SwapTable, Table

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """A data lake under a single root path. Folders are created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at ``root``, defaulting to a new lake in the cluster's shared folder."""
        return cls(spark, str(root or scratch.new_scratch_path(spark)))

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table's folder."""
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}: choose from {', '.join(LAYERS)}"
            )
        return files.join(self.root, layer, name)

    def table(self, layer: str, name: str) -> Table | SwapTable:
        """Return a table in the given layer.

        Gold tables use :class:`SwapTable` because they are read and merged into while jobs run.
        """
        if layer == "gold":
            return self.swap_table(layer, name)
        return Table(self.spark, name, self.path(layer, name))

    def swap_table(self, layer: str, name: str) -> SwapTable:
        """Return a blue-green table, which preserves its previous version if a write fails."""
        return SwapTable(self.spark, name, self.path(layer, name))

    def model_path(self, name: str) -> str:
        """Return the path where a trained model is saved."""
        return files.join(self.root, "models", name)

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return files.join(self.root, "streams", stream_name)

    @property
    def serving_path(self) -> str:
        """The default serving folder."""
        return files.join(self.root, "serving")
