"""A single interface to the four gold tables, independent of where they are stored."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ludolake.schemas import DIMENSIONS, GOLD, GOLD_GAMES, Dimension
from ludolake.sources import files
from ludolake.sources.inputs import read_with_inferred_schema, read_input
from ludolake.sources.lake import Lake
from ludolake.sources.tables import Table, require_columns

# Maps each gold table to its name in an input folder.
SERVING_INPUT_NAMES = {
    GOLD_GAMES: "served_games",
    **{dimension.pair_table: f"served_{dimension.plural}" for dimension in DIMENSIONS},
}


class Gold:
    """The games table and its genre, platform and store bridge tables, loaded lazily.

    A game may have several rows or no pairs, and a pair may reference a missing game. Pairs
    contain no nulls. They should be unique, and any duplicates are counted once.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = load_table

    @classmethod
    def served(cls, spark: SparkSession, folder: str) -> "Gold":
        """Load the ``served_*`` tables from an input folder."""
        return cls(lambda name: read_input(spark, folder, SERVING_INPUT_NAMES[name]))

    @classmethod
    def served_and_checked(cls, spark: SparkSession, folder: str) -> "Gold":
        """Load the ``served_*`` tables as stored, failing fast on a missing table or column."""
        tables = {
            name: read_with_inferred_schema(spark, folder, SERVING_INPUT_NAMES[name])
            for name in GOLD
        }
        for name, df in tables.items():
            require_columns(SERVING_INPUT_NAMES[name], df.schema, GOLD[name])
        return cls(tables.__getitem__)

    @classmethod
    def in_lake(cls, lake: Lake) -> "Gold":
        """Load the tables from a lake's gold layer."""
        return cls(lambda name: lake.table("gold", name).read(GOLD[name]))

    @classmethod
    def exported(cls, spark: SparkSession, folder: str) -> "Gold":
        """Load the exported tables from a serving folder."""
        return cls(lambda name: serving_table(spark, folder, name).read(GOLD[name]))

    @property
    def games(self) -> DataFrame:
        return self.table(GOLD_GAMES)

    def pairs(self, dimension: Dimension) -> DataFrame:
        """Return the bridge table of ``game_id`` and the dimension's name column."""
        return self.table(dimension.pair_table)

    def register(self, spark: SparkSession) -> "Gold":
        """Register the tables as temporary views under their gold names and return the views."""
        for name in GOLD:
            self.table(name).createOrReplaceTempView(name)
        return Gold({name: spark.table(name) for name in GOLD}.__getitem__)


def serving_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return a table in a serving folder, stored as plain Parquet so that any tool can read it."""
    return Table(spark, name, files.join(folder, name))
