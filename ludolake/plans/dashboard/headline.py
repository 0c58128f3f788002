"""Dashboard KPIs: game, genre and platform counts, median rating and median playtime.

The medians count each row once per genre-platform combination of its game. Weighting the row by
the number of combinations avoids generating the cross product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode_outer, lit, size, when

from ludolake.functions.numbers import positive_or_null, round_half_up
from ludolake.operators.frames import explode_labelled_rows
from ludolake.operators.quantiles import Histogram
from ludolake.plans.dashboard.selection import Selection

MEDIAN_METRICS = ("rating", "playtime")


def kpis(selection: Selection) -> DataFrame:
    """Compute the KPIs for one filter state. Always returns exactly one row."""
    return aggregate_kpis(
        build_kpi_contributions(selection.with_names().rows_and_games(*MEDIAN_METRICS))
    )


def row_weight() -> Column:
    """Return a row's weight in the medians: its genre count times its platform count."""
    return size("genres").cast("long") * size("platforms")


def build_kpi_contributions(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode detail and game-level rows into their contributions to each KPI (``figure``).

    The input must include the genre and platform lists. Each contribution has a ``weight``, the
    ``value`` or ``member_name`` it applies to, and the ``passthrough_cols``. Game-level rows
    contribute to the counts and detail rows to the medians.
    """

    def build_contribution(**overrides: Column) -> dict[str, Column]:
        return {"weight": lit(1), "value": lit(None), "names": lit(None)} | overrides

    contributions = {
        "game": build_contribution(),
        "genre": build_contribution(names=col("genres")),
        "platform": build_contribution(names=col("platforms")),
        **{
            metric: build_contribution(
                value=positive_or_null(metric), weight=row_weight()
            )
            for metric in MEDIAN_METRICS
        },
    }
    return (
        df.select(
            "is_game", *passthrough_cols, explode_labelled_rows("figure", contributions)
        )
        .filter(col("is_game") != col("figure").isin(*MEDIAN_METRICS))
        .withColumn("member_name", explode_outer("names"))
    )


def aggregate_kpis(contributions_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of :func:`build_kpi_contributions` into the five KPIs per key."""

    def value_for_kpi(kpi: str, column: str) -> Column:
        return when(col("figure") == kpi, col(column))

    histogram = Histogram.of(contributions_df, [*keys, "figure", "member_name"])
    return (
        histogram.medians(F.sum("weight").alias("weight"))
        .groupBy(*keys)
        .agg(
            coalesce(F.sum(value_for_kpi("game", "weight")), lit(0)).alias(
                "total_games"
            ),
            round_half_up(F.max(value_for_kpi("rating", "median")), 2).alias(
                "median_rating"
            ),
            round_half_up(F.max(value_for_kpi("playtime", "median")), 1).alias(
                "median_playtime_hrs"
            ),
            count(value_for_kpi("genre", "member_name")).alias("total_genres"),
            count(value_for_kpi("platform", "member_name")).alias("total_platforms"),
        )
    )
