"""Dashboard query entry points that read the ``served_*`` tables in ``folder``.

``filters`` is the page's filter state and selects all games by default. The ``state_*`` queries
return results for every filter state saved in the folder's ``filter_states`` table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ludolake.operators.frames import explode_labelled_rows
from ludolake.plans.dashboard import (
    charts,
    cube,
    headline,
    matrices,
    page,
    saved_states,
)
from ludolake.plans.dashboard.selection import NO_FILTERS, Filters, Selection
from ludolake.schemas import GENRE, PLATFORM, STORE
from ludolake.sources.gold import Gold, serving_table
from ludolake.sources.inputs import read_input
from ludolake.sources.scratch import new_scratch_path


def dashboard_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Write the page's 14 datasets to ``output`` and return their row counts and the total game count."""
    output = output or new_scratch_path(spark)
    write_results = page.build_page(
        spark, Gold.served_and_checked(spark, folder), filters, output
    )
    row_counts = {
        result.table: {"row_count": lit(result.rows).cast("long")}
        for result in write_results
    }
    kpis_df = serving_table(spark, output, "kpis").read()
    return kpis_df.select(explode_labelled_rows("dataset", row_counts), "total_games")


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year, genre, platform and age rating drop-down options, in display order."""
    return charts.filter_options(Gold.served(spark, folder))


def kpis(spark: SparkSession, folder: str, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return the KPIs: game, genre and platform counts, median rating and median playtime."""
    return headline.kpis(_load_selection(spark, folder, filters))


def top_genres(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top ten genres by game count, applying all filters except genre."""
    return charts.get_top_members(_load_selection(spark, folder, filters), GENRE)


def top_platforms(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top ten platforms by game count, applying all filters except platform."""
    return charts.get_top_members(_load_selection(spark, folder, filters), PLATFORM)


def top_stores(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top ten stores by game count."""
    return charts.get_top_members(_load_selection(spark, folder, filters), STORE)


def genre_platform_matrix(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Count games by genre and platform for the catalogue's top ten genres and top eight platforms."""
    return matrices.genre_platform_matrix(_load_selection(spark, folder, filters))


def matrix_pivot(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Pivot the genre-by-platform counts to wide format, with one column per platform series."""
    return matrices.pivot_count_matrix(_load_selection(spark, folder, filters))


def rating_by_genre_platform(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the median rating by genre and platform for the top eight genres and top five platforms."""
    return matrices.rating_by_genre_platform(_load_selection(spark, folder, filters))


def games_per_year(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Count games by release year, applying all filters except year."""
    return charts.games_per_year(_load_selection(spark, folder, filters))


def rating_dist(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the rating histogram with a bin width of 0.5."""
    return charts.rating_dist(_load_selection(spark, folder, filters))


def rating_vs_playtime(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return all points for the rating vs. playtime scatter plot."""
    return charts.rating_vs_playtime(_load_selection(spark, folder, filters))


def top_games(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top 100 games by rating."""
    return charts.top_games(_load_selection(spark, folder, filters))


def search_top_games(
    spark: SparkSession, folder: str, term: str = "or", filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the rows of the top games table that contain ``term``, in pages of 20."""
    return charts.search_top_games(_load_selection(spark, folder, filters), term)


def filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute game count and median rating for every filter combination, so filtering is a lookup."""
    return cube.filter_cube(Gold.served(spark, folder))


def state_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the games that match each saved filter state."""
    return _compute_per_state(spark, folder, saved_states.selection)


def state_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs for each saved filter state."""
    return _compute_per_state(spark, folder, saved_states.kpis)


def state_top_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten genres, platforms and stores for each saved filter state."""
    return _compute_per_state(spark, folder, saved_states.top_members)


def state_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre-by-platform count and median rating matrices for each saved filter state."""
    return _compute_per_state(spark, folder, saved_states.both_matrices)


def state_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the release year and rating histograms for each saved filter state."""
    return _compute_per_state(spark, folder, saved_states.histograms)


def state_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating vs. playtime scatter plot points for each saved filter state."""
    return _compute_per_state(spark, folder, saved_states.scatter)


def state_top_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 games by rating for each saved filter state."""
    return _compute_per_state(spark, folder, saved_states.top_games)


def _load_selection(spark: SparkSession, folder: str, filters: Filters) -> Selection:
    return Selection(Gold.served(spark, folder), filters)


def _compute_per_state(
    spark: SparkSession,
    folder: str,
    dataset: Callable[[saved_states.StateBatch], DataFrame],
) -> DataFrame:
    filter_states_df = read_input(spark, folder, "filter_states")
    return saved_states.compute_for_all_states(
        dataset, Gold.served(spark, folder), filter_states_df
    )
