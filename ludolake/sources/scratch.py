"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ludolake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to every executor.

    It may be unset only in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ludolake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return files.join(get_shared_folder(spark), f"ludolake-{uuid.uuid4().hex}")


def temporary_folder(spark: SparkSession) -> str:
    """Create a folder at a :func:`new_scratch_path` and register it for cleanup.

    It is deleted when the enclosing :func:`temporary_tables` block exits or, if there is none,
    when the application ends.
    """
    folder = new_scratch_path(spark)
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (stack := _cleanup_stack.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        stack.callback(fs.delete, hadoop_path, True)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, truncating its lineage.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives Spark accurate
    size statistics for join planning.
    """
    spark = df.sparkSession
    folder = temporary_folder(spark)
    df.write.mode("append").parquet(folder)
    materialized = spark.read.schema(df.schema).parquet(folder)
    _materialized_paths[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. Call once they are no longer needed."""
    for df in dfs:
        fs, hadoop_path = files.resolve_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        fs.delete(hadoop_path, True)


def materialize_and_measure(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate computed in the same job."""
    observation = Observation()
    materialized = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized in a ``with`` block or decorated job when it exits.

    Results must be written or collected before then.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
