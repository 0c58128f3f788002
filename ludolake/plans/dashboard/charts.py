"""The dashboard's lists, bar charts, scatter plot and table for one filter setting.

Ties are always broken, by name in code-point order or by game id, so results are deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    floor,
    lit,
    row_number,
    when,
)

from ludolake.functions.calendar import timeline_year
from ludolake.functions.numbers import positive_or_null, rating_bucket, round_half_up
from ludolake.functions.text import ascii_lower
from ludolake.operators.frames import explode_labelled_rows, union_all
from ludolake.operators.pairs import MEMBER_KEY, union_member_pairs
from ludolake.operators.picks import top_n_overall
from ludolake.plans.dashboard.selection import Selection
from ludolake.schemas import GENRE, PLATFORM, Dimension
from ludolake.sources.gold import Gold

# Display limits: bars per chart, total table rows and table rows per page.
TOP_MEMBERS = 10
TOP_GAMES = 100
ROWS_PER_PAGE = 20

POINT_COLUMNS = ("rating", "playtime_hrs", "esrb")
GAME_COLUMNS = (
    "game",
    "year",
    "esrb",
    "rating",
    "playtime_hrs",
    "ratings_count",
    "reviews_count",
)


def year_options(gold: Gold) -> DataFrame:
    """Return the year drop-down options as strings, latest first."""
    years = gold.games.select(F.year("released").alias("year")).dropna().distinct()
    return years.select(col("year").cast("string").alias("release_year")).orderBy(
        desc("release_year")
    )


def name_options(gold: Gold, dimension: Dimension) -> DataFrame:
    """Return the genre or platform drop-down options."""
    name_column = dimension.name_column
    return gold.pairs(dimension).select(name_column).distinct().orderBy(name_column)


def esrb_options(gold: Gold) -> DataFrame:
    """Return the age rating drop-down options."""
    return gold.games.select("esrb_name").distinct().orderBy("esrb_name")


def filter_options(gold: Gold) -> DataFrame:
    """Return the options of all four drop-downs, each with its list position in ``place``."""
    row_filters = {
        "year": {"member_name": F.year("released").cast("string")},
        "esrb": {"member_name": col("esrb_name")},
    }
    option_dfs = [
        gold.games.select(explode_labelled_rows("dimension", row_filters)),
        union_member_pairs(gold, [GENRE, PLATFORM]).select(*MEMBER_KEY),
    ]
    options = (
        union_all(option_dfs).dropna().distinct().toDF("filter_name", "option_value")
    )
    latest_first = when(col("filter_name") == "year", col("option_value")).desc()
    filter_window = Window.partitionBy("filter_name").orderBy(
        latest_first, "option_value"
    )
    return options.withColumn("place", row_number().over(filter_window))


def get_top_members(selection: Selection, dimension: Dimension) -> DataFrame:
    """Return the top genres, platforms or stores by game count, ignoring the chart's own filter."""
    name_column = dimension.name_column
    game_count = count_distinct("game_id").alias("game_count")
    counts = selection.pairs(dimension).groupBy(name_column).agg(game_count)
    return counts.orderBy(desc("game_count"), name_column).limit(TOP_MEMBERS)


def games_per_year(selection: Selection) -> DataFrame:
    """Count the selected games per release year, ignoring the year filter."""
    year = timeline_year(col("released")).alias("release_year")
    return _count_games_by_bucket(
        "release_year", selection.versions(year, all_years=True)
    )


def rating_dist(selection: Selection) -> DataFrame:
    """Count the selected games per rating bucket of width 0.5."""
    bucket = rating_bucket(positive_or_null("rating")).alias("rating_bucket")
    return _count_games_by_bucket("rating_bucket", selection.versions(bucket))


def _count_games_by_bucket(bucket: str, versions: DataFrame) -> DataFrame:
    return (
        versions.dropna()
        .groupBy(bucket)
        .agg(count("*").alias("game_count"))
        .orderBy(bucket)
    )


def is_scatter_point() -> Column:
    """Return whether a row has the positive rating and playtime that the scatter plot needs."""
    return (col("rating") > 0) & (col("playtime") > 0)


def rating_vs_playtime(selection: Selection) -> DataFrame:
    """Return one scatter point per plottable selected row, with its age rating as the series."""
    return format_for_display(selection.rows().filter(is_scatter_point())).select(
        *POINT_COLUMNS
    )


def format_for_display(games: DataFrame) -> DataFrame:
    """Format game rows with the ``GAME_COLUMNS``; ``exact_rating`` keeps the unrounded rating."""
    display_names = {"name": "game", "esrb_name": "esrb", "playtime": "playtime_hrs"}
    return games.withColumnsRenamed(
        {**display_names, "rating": "exact_rating"}
    ).withColumns(
        {"year": F.year("released"), "rating": round_half_up(col("exact_rating"), 2)}
    )


def get_rating_sort_order(*tie_breakers: str) -> list[Column]:
    """Return the sort order of displayed games: highest rating first, then most ratings."""
    base_order = [
        desc("exact_rating"),
        desc_nulls_last("ratings_count"),
        asc("game_id"),
    ]
    return [*base_order, *map(asc_nulls_last, tie_breakers)]


def top_games(selection: Selection) -> DataFrame:
    """Return the table of top-rated games in the selection."""
    return _get_top_rated_games(selection, *GAME_COLUMNS).drop("game_id")


def search_top_games(selection: Selection, term: str) -> DataFrame:
    """Search the top-rated games for ``term`` in the title or age rating, and paginate matches."""

    def contains_term(column: str) -> Column:
        return ascii_lower(col(column)).contains(ascii_lower(lit(term)))

    top_rated = _get_top_rated_games(selection, "game", "esrb")
    matches = top_rated.filter(contains_term("game") | contains_term("esrb"))
    index = row_number().over(Window.orderBy("place")) - 1
    page_no = (floor(index / ROWS_PER_PAGE) + 1).cast("int")
    return matches.select(
        page_no.alias("page_no"), (index % ROWS_PER_PAGE + 1).alias("row_no"), "*"
    )


def _get_top_rated_games(selection: Selection, *columns: str) -> DataFrame:
    rated = format_for_display(selection.rows().filter(col("rating") > 0))
    return top_n_overall(rated, get_rating_sort_order(*columns), TOP_GAMES).select(
        "place", "game_id", *columns
    )
