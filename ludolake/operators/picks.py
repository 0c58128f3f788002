"""First, last and top-N rows per group. Rows are reduced map-side, so skewed groups stay small."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key; nulls sort first."""
    return _select_one_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the largest ``order`` for each key; nulls sort first."""
    return _select_one_per_key(df, keys, order, max_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_row")
    )
    return selected.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark plans this as a window group limit on both sides of the shuffle, so a task sends at most
    ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def top_n_overall(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with their 1-based rank in ``place``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order)))
