"""Exact weighted ranks and quantiles, computed without collecting a group's rows in one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, ceil, col, floor, when

from ludolake.operators import ordering
from ludolake.sources.scratch import materialize_and_measure


@dataclass(frozen=True)
class Histogram:
    """The ``weight`` of each distinct ``value`` per key. A weight of w counts as w occurrences.

    Null values are excluded from ranks and quantiles, but retained for the other sums.
    """

    counts: DataFrame
    keys: Sequence[str]
    distinct_values: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value: str = "value",
        weight: Column | str = "weight",
        sums: Sequence[str] = (),
    ) -> "Histogram":
        """Build the histogram eagerly. ``sums`` names extra columns to sum per key and value."""
        counts = df.groupBy(*keys, col(value).alias("value")).agg(
            F.sum(weight).alias("weight"), *[F.sum(name).alias(name) for name in sums]
        )
        counts, distinct_values = materialize_and_measure(
            counts, approx_count_distinct("value")
        )
        return cls(counts, keys, distinct_values)

    def ranked(self) -> DataFrame:
        """Return the counts with cumulative (``running_total``) and total (``key_total``) weights.

        Ratings and hours have low cardinality regardless of the number of games, so one task can
        rank a key's values. High-cardinality values are ranked in range buckets instead.
        """
        valid_weight = when(col("value").isNotNull(), col("weight")).otherwise(0)
        if self.distinct_values > ordering.ROWS_PER_TASK:
            bucketed = ordering.with_range_buckets(self.counts, ["value"])
            return ordering.with_running_totals(
                bucketed, valid_weight, ["value"], self.keys
            ).drop(ordering.SLICE)
        running_window = Window.partitionBy(*self.keys).orderBy("value")
        key_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self.counts.withColumns(
            {
                "running_total": F.sum(valid_weight).over(running_window),
                "key_total": F.sum(valid_weight).over(key_window),
            }
        )

    def quantiles(
        self, fractions: Mapping[str, float], *aggregates: Column
    ) -> DataFrame:
        """Return one row per key, with a column per quantile and any other aggregates of counts."""
        quantile_columns = [
            _quantile(fraction).alias(name) for name, fraction in fractions.items()
        ]
        return self.ranked().groupBy(*self.keys).agg(*aggregates, *quantile_columns)

    def medians(self, *aggregates: Column) -> DataFrame:
        """Return each key's ``median``, averaging the two middle values for an even count."""
        return self.quantiles({"median": 0.5}, *aggregates)


def _quantile(fraction: float) -> Column:
    """Build an aggregate that interpolates n sorted values at position (n - 1) * fraction."""
    cumulative_weight = col("running_total")
    position = (col("key_total") - 1) * fraction

    def value_at(index: Column) -> Column:
        return F.min(when(index < cumulative_weight, col("value").cast("double")))

    low = value_at(floor(position))
    high = value_at(ceil(position))
    high_weight = F.max(position - floor(position))
    return when(low == high, low).otherwise(
        low * (1 - high_weight) + high * high_weight
    )
