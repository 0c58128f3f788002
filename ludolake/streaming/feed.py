"""Helpers for reading input tables as file streams and running streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ludolake.sources.inputs import INPUT_SCHEMAS, input_path, repartition_for_parsing
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import temporary_tables

NUM_SALT_BUCKETS = 1024

# State is never evicted, so it must be stored on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. A micro-batch is limited by ``max_files`` if set, else by ``max_bytes``.

    Without an ``interval``, a job processes all available files and stops. With one, such as
    "1 minute", it keeps running.
    """

    max_bytes: int = 64 * 2**30
    max_files: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_input_stream(
    spark: SparkSession, folder: str, name: str, trigger_config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if trigger_config.max_files is None:
        reader = reader.option("maxBytesPerTrigger", trigger_config.max_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
    # The file source requires a folder or a glob. Use a glob so that single files also work.
    return reader.parquet(input_path(folder, "{" + name + "}"))


def read_stream_for_parsing(
    spark: SparkSession, folder: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Like :func:`read_input_stream`, but repartition for jobs that parse JSON before a shuffle."""
    return repartition_for_parsing(
        read_input_stream(spark, folder, name, trigger_config), input_path(folder, name)
    )


def deduplicate_with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate narrow rows whose keys may be heavily skewed.

    Streaming ``dropDuplicates`` does no map-side combine before shuffling rows to the state store,
    so a salted first pass deduplicates each hot key across many tasks.
    """
    salted = df.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


def run(
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    trigger_config: Pace,
) -> None:
    """Run ``process_batch`` on each micro-batch in update mode, resuming from the checkpoint."""
    trigger = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    process_with_cleanup = temporary_tables()(process_batch)
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    with _with_default_settings(lake.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.option("checkpointLocation", lake.progress_path(name)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across several writes and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
