"""Suggest a genre from a game's tags.

The model is a table with one rule per tag, so it scales with the vocabulary and is applied with a
join. Each rule maps a tag to its most frequent genre and a confidence. The rules that match a game
are combined as independent evidence (noisy-OR).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    lit,
    log1p,
    min_by,
    struct,
    when,
)

from ludolake.operators.joins import join_lookup
from ludolake.operators.pairs import explode_names_with_rollup
from ludolake.operators.picks import first_per_key
from ludolake.operators.records import get_distinct_members, collect_member_sets
from ludolake.plans.models import training
from ludolake.schemas import GENRE, TAG
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize

MODEL = "genre"

# Smooths a rule's confidence, as if its tag had this many more games without the genre.
PRIOR_MISSES = 3


def train(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Learn tag-to-genre rules and their ``confidence`` from game-tag pairs and genre sets.

    The null tag's rule holds the most common genre, the fallback for games with only unseen tags.
    """
    train_df = join_lookup(tags, genres, "game_id").unionByName(
        genres, allowMissingColumns=True
    )
    counts = (
        explode_names_with_rollup(train_df, GENRE)
        .groupBy("tag_name", "genre_name")
        .count()
    )
    genre_frequency = when(col("genre_name").isNotNull(), col("count"))
    top_genre = min_by(
        "genre_name", when(genre_frequency > 0, struct(-genre_frequency, "genre_name"))
    )
    return counts.groupBy("tag_name").agg(
        top_genre.alias("genre_name"),
        (F.max(genre_frequency) / (F.max("count") + PRIOR_MISSES)).alias("confidence"),
    )


def predict(rules: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the ``suggested_genre`` for each tagged game."""
    log_prob_all_wrong = F.sum(log1p(-coalesce("confidence", lit(0.0))))
    genre_scores = (
        join_lookup(tags, rules.dropna(subset=["tag_name"]), "tag_name", "left")
        .groupBy("game_id", "genre_name")
        .agg(F.round(log_prob_all_wrong, 9).alias("doubt"))
    )
    suggestion = coalesce("genre_name", lit(_get_most_common_genre(rules))).alias(
        "suggested_genre"
    )
    top_genres = first_per_key(genre_scores, ["game_id"], ["doubt", "genre_name"])
    return top_genres.select("game_id", suggestion)


def fit_and_predict(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Train, save and evaluate the model, then return a suggestion for every tagged game."""
    tags = materialize(get_distinct_members(bronze, TAG))
    genres = materialize(collect_member_sets(bronze, GENRE))
    rules_table = training.get_model_table(lake, MODEL, "rules")
    rules_table.write(train(tags, genres.filter(~training.is_held_out())))

    predictions = materialize(
        predict(rules_table.read(), tags).join(genres, "game_id", "left")
    )
    most_common_genre = lit(_get_most_common_genre(rules_table.read())).cast("string")
    training.report_evaluation_metrics(
        predictions.filter(training.is_held_out()).dropna(subset=["genres"]),
        lake,
        MODEL,
        hit_rate=training.hit_rate(array_contains("genres", col("suggested_genre"))),
        baseline=training.hit_rate(array_contains("genres", most_common_genre)),
    )
    return predictions.select(
        "game_id",
        coalesce(array_size("genres"), lit(0)).alias("genre_count"),
        training.is_held_out().alias("held_out"),
        "suggested_genre",
    )


def score(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Suggest genres for a new batch with the saved rules."""
    return predict(
        training.get_model_table(lake, MODEL, "rules").read(),
        get_distinct_members(bronze, TAG),
    )


def _get_most_common_genre(rules: DataFrame) -> str | None:
    fallback_rule = rules.filter(col("tag_name").isNull()).first()
    return None if fallback_rule is None else fallback_rule.genre_name
