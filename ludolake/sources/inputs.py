"""Readers for input tables, each stored as a ``NAME.parquet`` file or folder in an input folder."""

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ludolake import schemas
from ludolake.sources import files
from ludolake.sources.tables import require_columns

INPUT_SCHEMAS = {
    "api_responses": schemas.RESPONSES,
    "bronze_games": schemas.BRONZE,
    "bronze_updates": schemas.UPDATES,
    "filter_states": schemas.FILTER_STATES,
    "served_games": schemas.GOLD[schemas.GOLD_GAMES],
    **{
        f"served_{dimension.plural}": dimension.pair_schema
        for dimension in schemas.DIMENSIONS
    },
    **{
        f"known_{dimension.plural}": dimension.key_schema
        for dimension in schemas.DIMENSIONS
    },
}

# Spark's minimum scan split size, in bytes on disk. JSON parsing benefits from much smaller tasks.
MIN_BYTES_PER_SCAN_TASK = 4 * 2**20
MIN_BYTES_PER_PARSE_TASK = 128 * 2**10


def input_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(folder, name))


def read_input_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like :func:`read_input`, but repartition as needed for jobs dominated by JSON parsing."""
    return repartition_for_parsing(
        read_input(spark, folder, name), input_path(folder, name)
    )


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that is too small for its scan to use the available cores.

    A table that already has enough scan tasks is not shuffled.
    """
    size_bytes = files.get_size_bytes(df.sparkSession, path)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_PARSE_TASK,
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 * math.ceil(size_bytes / MIN_BYTES_PER_SCAN_TASK)
        else df
    )


def read_known_keys(
    spark: SparkSession, folder: str
) -> dict[schemas.Dimension, DataFrame]:
    """Read the surrogate keys assigned by earlier loads, per dimension."""
    return {
        dim: read_input(spark, folder, f"known_{dim.plural}")
        for dim in schemas.DIMENSIONS
    }


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, for jobs that inspect the columns."""
    return spark.read.parquet(input_path(folder, name))


def read_validated_input(
    spark: SparkSession, folder: str, name: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`read_input_for_parsing`, but fail fast if a required column is missing.

    Intended for jobs that overwrite tables. Missing ``optional`` columns are omitted.
    """
    stored_schema = read_with_inferred_schema(spark, folder, name).schema
    require_columns(name, stored_schema, INPUT_SCHEMAS[name], optional)
    return read_input_for_parsing(spark, folder, name).drop(
        *set(optional).difference(stored_schema.names)
    )


def input_fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """Hash the path, size and modification time of every file in the given input tables."""
    file_statuses = [
        files.list_file_statuses(spark, input_path(folder, name)) for name in names
    ]
    return hashlib.sha256(repr(file_statuses).encode()).hexdigest()
