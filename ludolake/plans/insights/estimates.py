"""Approximate aggregations for analyses that tolerate a bounded error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from ludolake.functions.calendar import year_label
from ludolake.functions.numbers import positive_or_null
from ludolake.functions.sketches import distinct_sketch
from ludolake.operators.frames import explode_labelled_rows
from ludolake.operators.joins import join_lookup
from ludolake.operators.pairs import (
    collect_complete_name_lists,
    count_game_versions,
    collect_name_lists,
    explode_names,
    rows_and_games,
)
from ludolake.operators.quantiles import Histogram
from ludolake.operators.records import get_distinct_members
from ludolake.plans.dashboard.headline import MEDIAN_METRICS, row_weight
from ludolake.schemas import GENRE, PLATFORM, TAG
from ludolake.sources.gold import Gold

GAME_SKETCHES_TABLE = "game_count_sketches"

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The error in a tag's count is below 0.03% of all pairs. A 0.15% threshold therefore returns every
# tag above 0.2% and none below 0.1%, so the result has at most 1000 tags.
MAX_TRACKED_TAGS = 10_000
MIN_FREQUENT_TAG_SHARE = 0.0015
MAX_FREQUENT_TAGS = 1000


def compute_genre_kpis(gold: Gold) -> DataFrame:
    """Compute the headline KPIs for every genre in a single pass over the games.

    Quantile sketches do not support weights. Summing the weights per distinct value is cheaper
    than adding every combination to a sketch, so these KPIs are exact.
    """
    metrics = {name: {"value": positive_or_null(name)} for name in MEDIAN_METRICS}
    name_lists = collect_complete_name_lists(gold, [GENRE, PLATFORM])
    measures = {"games": col("is_game").cast("int"), "weight": row_weight()}
    weighted = join_lookup(
        rows_and_games(gold.games, *MEDIAN_METRICS), name_lists, "game_id"
    ).withColumns(measures)
    values = explode_names(weighted, GENRE).select(
        "*", explode_labelled_rows("metric", metrics)
    )
    histogram = Histogram.of(values, ["genre_name", "metric"], sums=["games"])

    def median_of(metric: str) -> Column:
        return F.max(when(col("metric") == metric, col("median")))

    return (
        histogram.medians(F.sum("games").alias("games"))
        .groupBy("genre_name")
        .agg(
            F.max("games").alias("total_games"),
            median_of("rating").alias("median_rating"),
            median_of("playtime").alias("median_playtime_hrs"),
        )
    )


def build_game_sketches(gold: Gold) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of distinct games per genre, platform and release year."""
    year = year_label(col("released"), undated="undated").alias("release_year")
    name_lists = collect_complete_name_lists(gold, [GENRE, PLATFORM])
    return (
        explode_names(
            count_game_versions(gold.games, year).join(name_lists, "game_id"),
            GENRE,
            PLATFORM,
        )
        .groupBy("genre_name", "platform_name", "release_year")
        .agg(distinct_sketch(col("game_id")).alias("sketch"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct games per genre, per platform, per year and overall.

    ``sketches`` is the output of :func:`build_game_sketches`.
    """
    groupings = {
        "genre": {"member_name": col("genre_name")},
        "platform": {"member_name": col("platform_name")},
        "year": {"member_name": col("release_year")},
        "all": {"member_name": lit("all")},
    }
    return (
        sketches.select(explode_labelled_rows("dimension", groupings), "sketch")
        .groupBy("dimension", "member_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("game_count"))
    )


def estimate_metric_quantiles(gold: Gold) -> DataFrame:
    """Estimate the quartiles and p99 of rating, playtime and library additions per platform."""

    def build_aggregates(metric: str) -> dict[str, Column]:
        values = _approximate_quantiles(metric, list(QUANTILES.values()))
        quantile_columns = {name: values[index] for index, name in enumerate(QUANTILES)}
        return {"value_count": count(positive_or_null(metric)), **quantile_columns}

    rows = explode_names(
        join_lookup(gold.games, collect_name_lists(gold, [PLATFORM]), "game_id"),
        PLATFORM,
    )
    aggregates = {
        metric: build_aggregates(metric) for metric in ("rating", "playtime", "added")
    }
    summary = rows.groupBy("platform_name").agg(
        explode_labelled_rows("metric", aggregates)
    )
    return summary.filter(col("value_count") > 0)


def find_frequent_tags(bronze: DataFrame) -> DataFrame:
    """Estimate game counts for tags with at least ``MIN_FREQUENT_TAG_SHARE`` of game-tag pairs."""
    limits = (lit(MAX_FREQUENT_TAGS), lit(MAX_TRACKED_TAGS))
    most_frequent = call_function("approx_top_k", col("tag_name"), *limits)
    return (
        get_distinct_members(bronze, TAG)
        .agg(count("*").alias("pairs"), most_frequent.alias("tags"))
        .select("pairs", inline("tags").alias("tag_name", "game_count"))
        .filter(col("game_count") >= MIN_FREQUENT_TAG_SHARE * col("pairs"))
        .drop("pairs")
    )


def _approximate_quantiles(metric: str, probabilities: list[float]) -> Column:
    return percentile_approx(
        positive_or_null(metric).cast("double"), probabilities, RANK_ACCURACY
    )
