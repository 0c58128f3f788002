"""DataFrame helpers shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ludolake.sources import files
from ludolake.sources.scratch import (
    materialize,
    materialize_and_measure,
    temporary_folder,
    temporary_tables,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Append a struct's fields as ``field_names``, replacing existing columns with those names.

    The struct is expanded through a generator, so a downstream filter never re-evaluates it.
    """
    output_names = {name.lower() for name in field_names}
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in output_names
    ]
    return df.select(*passthrough_cols, inline(array(struct_col)).alias(*field_names))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return the number of ``target_size`` partitions needed, at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / target_size))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about ``max_bytes``.

    Each task holds several copies of its batch off-heap, where Spark cannot spill them.
    A row that exceeds the limit is still sent intact.
    """
    return _override_conf(spark, _BATCH_BYTES_CONF, str(max_bytes))


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and delete its upstream shuffle files.

    The result survives executor loss, and only one phase's shuffle files are on disk at a time.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_and_observe(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize like :func:`settle`, also returning an aggregate computed in the same job."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize_and_measure(df, agg_expr)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``build_fn()`` like :func:`settle`, then delete its intermediate tables."""
    return _write_and_clean_up(spark, temporary_folder(spark), build_fn)


def materialize_once(
    spark: SparkSession, output_dir: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`materialize_and_clean_up`, but keep the output and reuse it on later runs.

    Each attempt writes to its own subdirectory, which prevents overwrites and partial reads.
    """
    attempt_dirs = [
        files.join(output_dir, name)
        for name in sorted(files.list_entry_names(spark, output_dir))
    ]
    for attempt_dir in attempt_dirs:
        if files.read_text(spark, files.join(attempt_dir, "_SUCCESS")) is not None:
            return spark.read.parquet(attempt_dir)
    return _write_and_clean_up(
        spark, files.join(output_dir, f"attempt-{uuid.uuid4().hex}"), build_fn
    )


def _write_and_clean_up(
    spark: SparkSession, output_dir: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    with temporary_tables(), _enable_shuffle_cleanup(spark):
        df = build_fn()
        df.write.mode("append").parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def with_index_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a contiguous zero-based row index per non-null ``key``, using salting to handle skew.

    Rows are salted with a hash of ``order_cols``. Each salt bucket is numbered independently, then
    offset by the row count of the key's preceding buckets. ``df`` is scanned twice.
    """
    salt_col = unique_column_name(df, "lane")
    offset_col = unique_column_name(df, "before")
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn(salt_col, pmod(xxhash64(*order_cols), lit(num_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(key).orderBy(salt_col)
    ) - col("count")
    offsets_df = (
        salted_df.groupBy(key, salt_col)
        .count()
        .select(key, salt_col, bucket_offset.alias(offset_col))
    )
    local_index = (
        row_number().over(Window.partitionBy(key, salt_col).orderBy(*order_cols)) - 1
    )
    indexed_df = salted_df.join(offsets_df, [key, salt_col]).withColumn(
        name, col(offset_col) + local_index
    )
    return indexed_df.drop(salt_col, offset_col)
