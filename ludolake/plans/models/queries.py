"""Entry points that run the models on the input tables in ``folder``.

Models and their evaluation metrics are saved under ``root``, where each predictor's ``score`` loads
its model for new batches. Without a root, a new lake is created in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from ludolake.plans.models import (
    age_ratings,
    anomalies,
    genres,
    ports,
    ratings,
    segments,
)
from ludolake.schemas import BRONZE_GAMES
from ludolake.sources.gold import Gold
from ludolake.sources.inputs import read_input, read_input_for_parsing
from ludolake.sources.lake import Lake


def predict_age_rating(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Learn age ratings from labelled games to improve on the 'Everyone' default for the rest."""
    bronze = read_input_for_parsing(spark, folder, BRONZE_GAMES)
    return age_ratings.fit_and_predict(bronze, Lake.at(spark, root))


def predict_rating(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Predict a rating for every game from its genres, platforms, release date and engagement."""
    return ratings.fit_and_predict(Gold.served(spark, folder), Lake.at(spark, root))


def suggest_genres(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Suggest a genre from a game's tags, to recover games that are dropped for having no genre."""
    return genres.fit_and_predict(
        read_input_for_parsing(spark, folder, BRONZE_GAMES), Lake.at(spark, root)
    )


def game_segments(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Cluster rated games into six segments by rating, playtime and popularity."""
    return segments.segment_games(
        Gold.served(spark, folder).games, Lake.at(spark, root)
    )


def recommend_ports(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Recommend three additional platforms per game based on where similar games were released."""
    return ports.fit_and_recommend(Gold.served(spark, folder), Lake.at(spark, root))


def suspicious_updates(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Score refetched records by how far their changes deviate from the fitted baselines."""
    updates = read_input(spark, folder, "bronze_updates")
    return anomalies.fit_and_predict(updates, Lake.at(spark, root))
