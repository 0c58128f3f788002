"""Rounding and bucketing of metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, length, lit, when


def positive_or_null(col_name: str) -> Column:
    """Return the metric if positive, otherwise null. The source uses 0 or -1 for "unknown"."""
    return when(col(col_name) > 0, col(col_name))


def round_half_up(number: Column, decimals: int) -> Column:
    """Round a non-negative double half up to ``decimals`` decimal places.

    Rounds the binary value to match the dashboard's database. Spark's built-in rounding uses the
    decimal representation, so it differs on values such as 1.005.
    """
    scale = 10**decimals
    shifted = number * scale + 0.5
    # Spark's floor returns a bigint. Doubles of magnitude 2**52 or more are already integers.
    return when(F.abs(shifted) < 2.0**52, floor(shifted)).otherwise(shifted) / scale


def rating_bucket(rating: Column) -> Column:
    """Round a rating half up to the nearest multiple of 0.5."""
    return (F.round(rating * 2) / 2).cast("decimal(3,1)")


def power_of_two_floor(number: Column) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(number)) - 1)
