"""Genre-by-platform matrices of game counts and median ratings.

The axes use the most common names in the full catalogue, so filters do not change them. Each
game's name lists are collected once and reused for axes and cells, which avoids joining the pair
tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    asc,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
)

from ludolake.functions.numbers import round_half_up
from ludolake.functions.text import text_array
from ludolake.operators.frames import union_all
from ludolake.operators.pairs import MEMBER_KEY, explode_names
from ludolake.operators.picks import top_n_per_group
from ludolake.operators.quantiles import Histogram
from ludolake.operators.records import explode_all_members
from ludolake.plans.dashboard.selection import Selection
from ludolake.schemas import GENRE, PLATFORM, Dimension

# Maximum number of genres and platforms in each chart.
COUNT_MATRIX_LIMITS = {GENRE: 10, PLATFORM: 8}
RATING_MATRIX_LIMITS = {GENRE: 8, PLATFORM: 5}

CELL_KEYS = (GENRE.name_column, PLATFORM.name_column)


@dataclass(frozen=True)
class Axes:
    """Axis labels of the count matrix, most common first. The rating matrix uses a prefix of each."""

    names: Mapping[Dimension, list[str]]

    @classmethod
    def of(cls, name_lists_df: DataFrame) -> "Axes":
        """Build axes from the top names by game count, breaking ties by code-point order."""
        members_df = explode_all_members(name_lists_df, dimensions=COUNT_MATRIX_LIMITS)
        counts_df = members_df.groupBy(*MEMBER_KEY).agg(count("*").alias("games"))
        sort_order = [desc("games"), asc("member_name")]
        top_rows = top_n_per_group(
            counts_df, ["dimension"], sort_order, max(COUNT_MATRIX_LIMITS.values())
        ).collect()
        top_rows.sort(key=lambda row: row.place)
        names = {
            dimension: [
                row.member_name for row in top_rows if row.dimension == dimension.name
            ][:limit]
            for dimension, limit in COUNT_MATRIX_LIMITS.items()
        }
        return cls(names)

    def in_cells(self, df: DataFrame, limits: Mapping[Dimension, int]) -> DataFrame:
        """Explode each row's name lists into one row per matrix cell within the axis limits."""
        for axis, limit in limits.items():
            is_on_axis = col(axis.name_column).isin(self.names[axis][:limit])
            df = explode_names(df, axis).filter(is_on_axis)
        return df


def genre_platform_matrix(selection: Selection) -> DataFrame:
    """Count the selected games per cell of the count matrix, omitting empty cells."""
    selection = selection.with_names(reused=True)
    games_df = Axes.of(selection.lists).in_cells(
        selection.versions(), COUNT_MATRIX_LIMITS
    )
    counts_df = games_df.groupBy(*CELL_KEYS).agg(count("*").alias("game_count"))
    return counts_df.orderBy("genre_name", desc("game_count"), "platform_name")


def pivot_count_matrix(selection: Selection) -> DataFrame:
    """Pivot the count matrix to one column per platform, listed in order in ``series_names``."""
    selection = selection.with_names(reused=True)
    axes = Axes.of(selection.lists)
    games_df = axes.in_cells(selection.versions(), {GENRE: COUNT_MATRIX_LIMITS[GENRE]})
    axis_platforms = text_array(axes.names[PLATFORM])
    platform_counts = [
        count_if(array_contains("platforms", get(axis_platforms, i))).alias(
            f"platform_{i + 1}"
        )
        for i in range(COUNT_MATRIX_LIMITS[PLATFORM])
    ]
    axis_genres_df = games_df.sparkSession.tvf.explode(text_array(axes.names[GENRE]))
    return (
        union_all([games_df, axis_genres_df.toDF("genre_name")])
        .groupBy("genre_name")
        .agg(
            *platform_counts, lit("|".join(axes.names[PLATFORM])).alias("series_names")
        )
    )


def rating_by_genre_platform(selection: Selection) -> DataFrame:
    """Compute the exact median rating per cell of the rating matrix, omitting unrated cells."""
    selection = selection.with_names(reused=True)
    rated_df = selection.rows().filter(col("rating") > 0)
    cell_rows_df = Axes.of(selection.lists).in_cells(rated_df, RATING_MATRIX_LIMITS)
    histogram = Histogram.of(cell_rows_df, CELL_KEYS, "rating", lit(1))
    median_rating = round_half_up(col("median"), 2).alias("median_rating")
    return histogram.medians().select(*CELL_KEYS, median_rating).orderBy(*CELL_KEYS)
