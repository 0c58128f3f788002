"""Player and critic reception metrics, computed from bronze columns that silver drops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit
from pyspark.sql.types import MapType

from ludolake.functions.cleaning import name_set
from ludolake.functions.json_text import parse_json
from ludolake.operators.joins import join_lookup
from ludolake.operators.quantiles import Histogram
from ludolake.operators.records import clean_values, get_first_records, parse_lists
from ludolake.schemas import GENRE, STRING
from ludolake.sources.scratch import materialize


def aggregate_status_by_genre(bronze: DataFrame) -> DataFrame:
    """Aggregate ``games``, ``libraries`` and library ``share`` by genre and status, e.g. 'finished'.

    Uses the first record of each game. Statuses are not known in advance, and only positive
    integer counts are included. ``libraries`` is a decimal because the sum may overflow a bigint.
    """
    games = parse_lists(
        get_first_records(bronze, ["genres", "added_by_status"]), [GENRE]
    )
    statuses = parse_json(col("added_by_status"), MapType(STRING, STRING))
    counts = (
        games.select(
            name_set("genres").alias("genres"), explode(statuses).alias("status", "n")
        )
        .withColumn("libraries", col("n").try_cast("long").cast("decimal(38, 0)"))
        .filter(col("libraries") > 0)
        .withColumn("genre_name", explode("genres"))
        .groupBy("genre_name", "status")
        .agg(count("*").alias("games"), F.sum("libraries").alias("libraries"))
    )
    genre_total = F.sum("libraries").over(Window.partitionBy("genre_name"))
    return counts.withColumn("share", col("libraries").cast("double") / genre_total)


def compute_critic_player_gap(bronze: DataFrame) -> DataFrame:
    """Compute the ``gap`` between player and critic scores for each game that has both.

    The two scales differ, so each score is converted to its percentile rank among these games,
    with ties counted as half. A positive gap means players rank the game higher than critics do.
    Uses the first record of each game.
    """
    scores = clean_values(get_first_records(bronze, ["metacritic", "rating"]))
    ranked = games = materialize(scores.filter("metacritic > 0 AND rating > 0"))
    percentile_rank = (col("running_total") - col("weight") / 2) / col("key_total")
    for score_col, rank_col in (
        ("metacritic", "critic_standing"),
        ("rating", "player_standing"),
    ):
        histogram = Histogram.of(games, [], score_col, lit(1)).ranked()
        ranked = join_lookup(
            ranked,
            histogram.select("value", percentile_rank).toDF(score_col, rank_col),
            score_col,
        )
    return ranked.withColumn("gap", col("player_standing") - col("critic_standing"))
