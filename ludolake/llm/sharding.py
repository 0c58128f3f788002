"""Contiguous, size-balanced sharding based on global prefix sums. Uses only DataFrame functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from ludolake.llm.frames import utf8_bytes, quoted_col, settle, get_shuffle_partitions

SHARD_COLUMNS = ("size", "shard", "slot", "byte_offset")


def stored_size(column: str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus a separator byte."""
    return octet_length(utf8_bytes(column)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column | None = None, order: str = "doc_id"
) -> DataFrame:
    """Assign rows, sorted by ``order``, to ``num_shards`` contiguous shards of equal target size.

    Adds ``size`` (default :func:`stored_size`), ``shard``, ``slot`` (zero-based position in the
    shard) and ``byte_offset`` (bytes preceding the row in its shard). A row is assigned to the shard
    containing its midpoint, so a shard deviates from its target by less than the largest row.

    Rows are range-partitioned and summed within each partition. Only one total per partition is
    summed globally.

    Edge cases: a null ``order`` sorts first, and a null ``size`` counts as 0. Ties and duplicate
    rows get distinct slots and are distributed across partitions like any other rows. A row larger
    than the target is never split, so it may leave an adjacent shard empty. Empty input returns no
    rows. Columns named like the four added ones are overwritten; all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = stored_size() if size is None else coalesce(size.cast("long"), lit(0))
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in SHARD_COLUMNS
    ]
    tiebreaker = monotonically_increasing_id()
    sort_key = struct(
        col(order).alias("key"), size.alias("size"), tiebreaker.alias("arrival")
    )
    keyed_df = df.select(
        struct(*passthrough_cols).alias("row"),
        size.alias("size"),
        sort_key.alias("place"),
    )
    # Materialize so that a retry cannot move a row out of the partition it was counted in.
    partitioned_df = settle(
        keyed_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), "place"
        ).withColumn("part", spark_partition_id())
    )
    offsets_df = _with_prefix_sums(partitioned_df)
    twice_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(28, 0)")
    shard_id = call_function(
        "div", twice_midpoint * num_shards, greatest(2 * col("total"), lit(1))
    )
    offsets_df = offsets_df.withColumn(
        "shard", least(shard_id, lit(num_shards - 1)).cast("int")
    )
    shard_starts = offsets_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row"),
        F.min("bytes_before").alias("first_byte"),
    )
    return offsets_df.join(broadcast(shard_starts), "shard").select(
        "row.*",
        "size",
        "shard",
        (col("rows_before") - col("first_row")).alias("slot"),
        (col("bytes_before") - col("first_byte")).alias("byte_offset"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard, sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add the number of rows and bytes preceding each row, and the ``total`` byte count."""
    partition_totals = df.groupBy("part").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    cumulative_window = Window.orderBy("part")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("rows").over(cumulative_window) - col("rows")).alias("part_row"),
        (F.sum("bytes").over(cumulative_window) - col("bytes")).alias("part_byte"),
        F.sum("bytes").over(full_window).alias("total"),
    )
    partition_window = Window.partitionBy("part").orderBy("place")
    running_bytes = F.sum("size").over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(broadcast(partition_offsets), "part").withColumns(
        {
            "rows_before": col("part_row") + row_number().over(partition_window) - 1,
            "bytes_before": col("part_byte") + running_bytes - col("size"),
        }
    )
