"""Rankings of games and tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, desc_nulls_last, lit

from ludolake.functions.calendar import timeline_year
from ludolake.operators.joins import join_lookup
from ludolake.operators.pairs import deduplicate_pairs_by_game, explode_names
from ludolake.operators.picks import last_per_key, top_n_per_group
from ludolake.operators.quantiles import Histogram
from ludolake.operators.records import get_distinct_members, collect_member_sets
from ludolake.schemas import GENRE, TAG
from ludolake.sources.gold import Gold
from ludolake.sources.scratch import materialize

GAMES_PER_GENRE_AND_YEAR = 3
TAGS_PER_GENRE = 10

# A game's score is a Bayesian average that adds this many votes at the catalogue's median rating.
PRIOR_VOTES = 25


def get_top_games_per_genre_year(gold: Gold) -> DataFrame:
    """Return the top-rated games per genre and year, using each game's top-rated row per year."""
    year = timeline_year(col("released")).alias("release_year")
    rated = gold.games.filter(col("rating") > 0).select(
        "game_id", year, "rating", "ratings_count"
    )
    dated = rated.dropna(subset=["release_year"])
    deduplicated = last_per_key(
        dated, ["game_id", "release_year"], ["rating", "ratings_count"]
    )
    with_genres = deduplicated.join(
        deduplicate_pairs_by_game(gold.pairs(GENRE)), "game_id"
    )
    group_keys = ["genre_name", "release_year"]
    order_by = [desc("rating"), desc_nulls_last("ratings_count"), asc("game_id")]
    top_games = top_n_per_group(
        with_genres, group_keys, order_by, GAMES_PER_GENRE_AND_YEAR
    )
    return top_games.select(*group_keys, "place", "game_id", "rating", "ratings_count")


def rank_by_weighted_rating(games: DataFrame) -> DataFrame:
    """Return the ``score`` and rank (``place``) of each game with votes; ties share a rank.

    Ranks are computed over the distinct scores to avoid a global sort of the games.
    """
    rated = games.select("game_id", "rating", "ratings_count").filter(
        (col("rating") > 0) & (col("ratings_count") > 0)
    )
    deduplicated = materialize(
        last_per_key(rated, ["game_id"], ["ratings_count", "rating"])
    )
    median = (
        Histogram.of(deduplicated, [], "rating", lit(1)).medians().first().median or 0.0
    )
    votes = col("ratings_count").cast("double")
    score = (votes * col("rating") + PRIOR_VOTES * median) / (votes + PRIOR_VOTES)
    scored = deduplicated.withColumn("score", score)

    score_histogram = Histogram.of(scored, [], "score", lit(1)).ranked()
    rank = col("key_total") - col("running_total") + 1
    score_ranks = score_histogram.select(
        col("value").alias("score"), rank.alias("place")
    )
    return join_lookup(scored, score_ranks, "score")


def get_top_tags_per_genre(bronze: DataFrame) -> DataFrame:
    """Return each genre's most common tags and the ``share`` of its games that have each tag."""
    genres = materialize(collect_member_sets(bronze, GENRE))
    tagged = explode_names(
        join_lookup(get_distinct_members(bronze, TAG), genres, "game_id"), GENRE
    )
    counts = tagged.groupBy("genre_name", "tag_name").agg(
        count("*").alias("game_count")
    )
    order_by = [desc("game_count"), asc("tag_name")]
    top_tags = top_n_per_group(counts, ["genre_name"], order_by, TAGS_PER_GENRE)
    genre_totals = explode_names(genres, GENRE).groupBy("genre_name").count()
    share = (col("game_count") / col("count")).alias("share")
    with_totals = top_tags.join(genre_totals, "genre_name")
    return with_totals.select("genre_name", "place", "tag_name", "game_count", share)
