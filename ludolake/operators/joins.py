"""Joins for skewed or nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bitwise_not, col
from pyspark.sql.types import IntegralType


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come straight from a
    shuffle. A lookup already grouped by the key needs no shuffle, which would leave the hot key in
    one task. Joining on a one-to-one encoding of the key forces a shuffle of the lookup.
    Spark still broadcasts the lookup if it is small enough.
    """
    encode_key = (
        bitwise_not if isinstance(df.schema[key].dataType, IntegralType) else array
    )
    encoded_lookup = lookup.withColumn("_key", encode_key(key)).drop(key)
    return df.join(encoded_lookup, encode_key(key) == col("_key"), how).drop("_key")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
