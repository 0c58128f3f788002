"""Release trends. Window functions run over counts per name and year, not individual games."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from ludolake.functions.calendar import timeline_year
from ludolake.operators.frames import union_all
from ludolake.operators.pairs import deduplicate_pairs_by_game
from ludolake.schemas import GENRE, PLATFORM
from ludolake.sources.gold import Gold


def compute_genre_share_by_year(gold: Gold) -> DataFrame:
    """Compute each genre's share of games per year, along with its previous-year share.

    The previous share is 0 if that year had games but none in the genre, and null if it had none.
    """
    year = timeline_year(col("released")).alias("release_year")
    releases = gold.games.select("game_id", year).dropna().distinct()
    # Each release is also counted under a null genre, which holds the total across all genres.
    counts = (
        union_all(
            [
                releases.join(deduplicate_pairs_by_game(gold.pairs(GENRE)), "game_id"),
                releases,
            ]
        )
        .groupBy("genre_name", "release_year")
        .agg(count("*").alias("game_count"))
    )
    genre_window = Window.partitionBy("genre_name").orderBy("release_year")
    with_history = counts.select(
        "*",
        F.sum("game_count")
        .over(genre_window.rangeBetween(-1, -1))
        .alias("previous_count"),
        F.sum("game_count").over(genre_window).alias("running_count"),
    )

    def year_total(column_name: str) -> Column:
        rollup_value = when(col("genre_name").isNull(), col(column_name))
        return F.max(rollup_value).over(Window.partitionBy("release_year"))

    previous_share = coalesce("previous_count", lit(0)) / year_total("previous_count")
    return with_history.select(
        "genre_name",
        "release_year",
        "game_count",
        year_total("game_count").alias("year_games"),
        (col("game_count") / year_total("game_count")).alias("share"),
        previous_share.alias("previous_share"),
        "running_count",
    ).dropna(subset=["genre_name"])


def compute_platform_lifecycle(gold: Gold) -> DataFrame:
    """Compute the years each platform's releases began, peaked, reached 50% and 90%, and ended.

    Each game is counted in its earliest release year.
    """
    first_year = F.min(timeline_year(col("released"))).alias("year")
    releases = gold.games.groupBy("game_id").agg(first_year).dropna()
    with_platforms = releases.join(
        deduplicate_pairs_by_game(gold.pairs(PLATFORM)), "game_id"
    )
    counts = with_platforms.groupBy("platform_name", "year").count()
    platform_window = Window.partitionBy("platform_name")
    cumulative_counts = counts.select(
        "*",
        F.sum("count").over(platform_window.orderBy("year")).alias("so_far"),
        F.sum("count").over(platform_window).alias("total"),
    )

    def percentile_year(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("total"), col("year")))

    return cumulative_counts.groupBy("platform_name").agg(
        F.sum("count").alias("game_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        max_by("year", struct("count", -col("year"))).alias("peak_year"),
        F.max("count").alias("peak_games"),
        percentile_year(50).alias("half_year"),
        percentile_year(90).alias("tail_year"),
    )
