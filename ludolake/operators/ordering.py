"""Window calculations over sequences that are too long for one task.

A sequence is split into consecutive range buckets. Windows run within each bucket, and one summary
row per bucket carries state across bucket boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from ludolake.operators.frames import union_all
from ludolake.operators.joins import join_null_safe
from ludolake.sources.scratch import materialize_and_measure

SLICE = "_slice"

# Up to this many rows are sorted in a single task, without range bucketing.
ROWS_PER_TASK = 100_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 20


def with_range_buckets(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign rows to consecutive range buckets of ``order`` with roughly equal row counts.

    The boundaries come from a bounded sample and are embedded in the plan, so a row keeps its
    bucket when a task is retried. They affect only load balancing, never results.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES) * SAMPLES_PER_SLICE
    )
    keys = rows.select(struct(*order).alias("key"))
    sample = keys.sample(min(1.0, sample_size / max(rows.count(), 1)), seed=0)
    sorted_keys = sort_array(collect_list("key"))
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    boundaries_json, count = sample.agg(
        to_json(boundary_keys), size(boundary_keys)
    ).first()
    boundaries = from_json(lit(boundaries_json), ArrayType(keys.schema["key"].dataType))
    return rows.withColumn(SLICE, _search_boundaries(struct(*order), boundaries, count))


def _search_boundaries(key: Column, boundaries: Column, count: int) -> Column:
    """Count the sorted boundaries at or below the key, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= key, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(max(count, 1).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def with_running_totals(
    bucketed: DataFrame, amount: Column, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative and total sums of ``amount`` per key.

    ``running_total`` includes the current row and its ties; ``key_total`` covers the whole key.
    """
    key_window = Window.partitionBy(*keys)
    preceding_total = F.sum("_inside").over(key_window.orderBy(SLICE)) - col("_inside")
    offsets = (
        bucketed.groupBy(*keys, SLICE)
        .agg(F.sum(amount).alias("_inside"))
        .withColumns(
            {"_before": preceding_total, "key_total": F.sum("_inside").over(key_window)}
        )
    )
    bucket_running_total = F.sum(amount).over(
        Window.partitionBy(*keys, SLICE).orderBy(*order)
    )
    return (
        join_null_safe(bucketed, offsets, [*keys, SLICE])
        .withColumn("running_total", col("_before") + bucket_running_total)
        .drop("_before", "_inside")
    )


def with_row_numbers(rows: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Number rows from 1 without gaps; ``order`` must uniquely identify each row."""
    rows, row_count = materialize_and_measure(rows, F.count("*"))
    if row_count <= ROWS_PER_TASK:
        return rows.withColumn(
            name, row_number().over(Window.orderBy(*order)).cast("long")
        )
    numbered = with_running_totals(with_range_buckets(rows, order), lit(1), order)
    return numbered.select(*rows.columns, col("running_total").alias(name))


def with_previous(
    bucketed: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null if none.

    The buckets must be ranges of ``(key, *order)``, which must uniquely identify each row.
    """
    return _with_neighbour(bucketed, key, order, columns, "previous", offset=1)


def with_next(
    bucketed: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``next``, the counterpart of :func:`with_previous`; null for a key's last row."""
    return _with_neighbour(bucketed, key, order, columns, "next", offset=-1)


def _with_neighbour(
    bucketed: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    name: str,
    offset: int,
) -> DataFrame:
    """Copy each bucket's boundary row into the adjacent bucket, then apply ``lag`` per bucket."""
    rows = bucketed.withColumn("_values", struct(*columns))
    boundary_agg = max_by if offset > 0 else min_by
    boundary_row = boundary_agg(struct(key, *order, "_values"), struct(key, *order))
    adjacent_bucket = lead(SLICE, offset).over(Window.orderBy(SLICE))
    overlap_rows = (
        rows.groupBy(SLICE)
        .agg(boundary_row.alias("_edge"))
        .select("_edge.*", adjacent_bucket.alias(SLICE), lit(True).alias("_lent"))
    )
    neighbour = lag("_values", offset).over(
        Window.partitionBy(key, SLICE).orderBy(*order)
    )
    return (
        union_all([rows, overlap_rows])
        .withColumn(name, neighbour)
        .filter(col("_lent").isNull())
        .drop("_values", "_lent")
    )
