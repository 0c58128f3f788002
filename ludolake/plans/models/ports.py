"""Recommend additional platforms for a game based on where similar games were released.

A game belongs to several peer groups: all games, those of its era, and those of its era on each of
its platforms. A platform's score is the sum of its shares in these groups. Games with the same era
and platforms share a profile, so recommendations are computed once per profile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ludolake.functions.calendar import era
from ludolake.operators.joins import join_lookup
from ludolake.operators.pairs import collect_name_lists
from ludolake.plans.models import training
from ludolake.schemas import PLATFORM
from ludolake.sources.gold import Gold
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize

MODEL = "ports"
RECOMMENDATIONS = 3

# Smoothing term added to a group's size when computing shares, which down-weights small groups.
PRIOR_GAMES = 50
# The global group mainly breaks ties, and makes every platform a candidate.
EVERYONE = "all games"
EVERYONE_WEIGHT = 0.05


def build_game_profiles(gold: Gold, hold_out: bool) -> DataFrame:
    """Return each game's ``profile`` (era and visible platforms) and ``hidden`` platform, if any.

    With ``hold_out``, each multi-platform holdout game has one platform hidden, chosen by game id.
    """
    platforms = sort_array(PLATFORM.plural)
    holdout_index = call_function("div", col("game_id"), lit(training.HOLDOUT_MODULUS))
    should_hide = lit(hold_out) & training.is_held_out() & (size(platforms) > 1)
    hidden_platform = when(
        should_hide, get(platforms, pmod(holdout_index, size(platforms)).cast("int"))
    )
    profile = struct(
        era(col("released")).alias("era"),
        array_except(platforms, array(hidden_platform)).alias("platforms"),
    )
    release_dates = gold.games.groupBy("game_id").agg(
        F.min("released").alias("released")
    )
    game_platforms = collect_name_lists(gold, [PLATFORM]).join(
        release_dates, "game_id", "left"
    )
    return game_platforms.select(
        "game_id", profile.alias("profile"), hidden_platform.alias("hidden")
    )


def train(profiles: DataFrame) -> DataFrame:
    """Compute each platform's ``share`` per peer ``group`` from profiles and their ``count``."""
    memberships = _explode_peer_groups(profiles)
    group_sizes = memberships.groupBy("group").agg(F.sum("count").alias("size"))
    weight = when(col("group") == EVERYONE, EVERYONE_WEIGHT).otherwise(1.0)
    share = weight * col("games") / (col("size") + PRIOR_GAMES)
    return (
        memberships.withColumn("platform_name", explode("profile.platforms"))
        .groupBy("group", "platform_name")
        .agg(F.sum("count").alias("games"))
        .join(group_sizes, "group")
        .select("group", "platform_name", share.alias("share"))
    )


def recommend(shares: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the top additional platforms for each distinct profile in the ``advice`` array."""
    scores = (
        _explode_peer_groups(profiles)
        .join(shares, "group")
        .filter(~array_contains("profile.platforms", col("platform_name")))
        .groupBy("profile", "platform_name")
        .agg(F.round(F.sum("share"), 12).alias("score"))
    )
    top_platforms = F.slice(_collect_platforms_by_score("score"), 1, RECOMMENDATIONS)
    return scores.groupBy("profile").agg(top_platforms.alias("advice"))


def fit_and_recommend(gold: Gold, lake: Lake) -> DataFrame:
    """Train, save and evaluate the model, then return each game's recommendations by ``place``."""
    games = materialize(build_game_profiles(gold, hold_out=True))
    profiles = materialize(games.groupBy("profile").count())
    shares_table = training.get_model_table(lake, MODEL, "shares")
    shares_table.write(train(profiles))
    recommendations = materialize(
        join_lookup(games, recommend(shares_table.read(), profiles), "profile", "left")
    )

    global_ranking = (
        shares_table.read()
        .filter(col("group") == EVERYONE)
        .agg(_collect_platforms_by_score("share"))
        .first()[0]
    )
    most_popular = array_except(
        lit(global_ranking).cast("array<string>"), "profile.platforms"
    )

    def hit_rate_at_k(ranked_platforms: Column) -> Column:
        top_k = F.slice(ranked_platforms, 1, RECOMMENDATIONS)
        return training.hit_rate(array_contains(top_k, col("hidden")))

    training.report_evaluation_metrics(
        recommendations.dropna(subset=["hidden"]),
        lake,
        MODEL,
        share_found=hit_rate_at_k(col("advice")),
        baseline=hit_rate_at_k(most_popular),
    )
    return _explode_recommendations(recommendations)


def score(gold: Gold, lake: Lake) -> DataFrame:
    """Recommend platforms for a new batch with the saved shares, without hiding any platforms."""
    games = materialize(build_game_profiles(gold, hold_out=False))
    shares = training.get_model_table(lake, MODEL, "shares").read()
    recommendations = recommend(shares, games.select("profile").distinct())
    return _explode_recommendations(join_lookup(games, recommendations, "profile"))


def _explode_recommendations(recommendations: DataFrame) -> DataFrame:
    exploded = recommendations.select(
        "game_id", posexplode("advice").alias("index", "platform_name")
    )
    return exploded.select(
        "game_id", (col("index") + 1).alias("place"), "platform_name"
    )


def _explode_peer_groups(profiles: DataFrame) -> DataFrame:
    era_group = col("profile.era")
    platform_groups = transform(
        "profile.platforms", lambda name: concat_ws(" on ", era_group, name)
    )
    groups = concat(array(lit(EVERYONE), era_group), platform_groups)
    return profiles.withColumn("group", explode(groups))


def _collect_platforms_by_score(score: str) -> Column:
    """Collect platform names by descending score, breaking ties in code-point order."""
    return sort_array(collect_list(struct(-col(score), "platform_name")))[
        "platform_name"
    ]
