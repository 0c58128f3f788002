"""Co-occurrence analyses of genres, stores and platforms.

Each analysis starts from the games' distinct name sets and their game counts. Combinations are
generated within each set, whose size is bounded by the dimension's cardinality, so the games are
never self-joined.
"""

from collections import Counter, defaultdict

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    arrays_overlap,
    arrays_zip,
    col,
    explode,
    lit,
    min_by,
    nullifzero,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from ludolake.functions.text import text_array
from ludolake.operators.pairs import (
    append_rollup_null,
    collect_name_lists,
    count_games_by_name_set,
)
from ludolake.schemas import GENRE, PLATFORM, STORE, Dimension
from ludolake.sources.gold import Gold
from ludolake.sources.scratch import materialize

MIN_SUPPORT_PERCENT = 1
LOOKAHEAD = 64


def compute_overlaps(gold: Gold, dimension: Dimension) -> DataFrame:
    """Count ``shared_games`` for each co-occurring ``name`` and ``other``, including self-pairs.

    Each row also has the game counts of both names (``games``, ``other_games``) and ``all_games``.
    The self-pair row holds the name's ``exclusive_games``. All totals come from one aggregation.
    """
    exclusive_games = when(size("names") == 1, col("games")).otherwise(0)
    counts = (
        count_games_by_name_set(gold, dimension)
        .withColumn("name", explode(append_rollup_null(col("names"))))
        .withColumn("other", explode(append_rollup_null(col("names"))))
        .groupBy("name", "other")
        .agg(
            F.sum("games").alias("shared_games"),
            F.sum(exclusive_games).alias("exclusive_games"),
        )
    )
    other_window = Window.partitionBy("other")
    return (
        counts.withColumn(
            "games", F.max("shared_games").over(Window.partitionBy("name"))
        )
        .withColumn("other_games", F.max("shared_games").over(other_window))
        .withColumn("all_games", F.max("games").over(other_window))
        .dropna(subset=["name", "other"])
    )


def compute_genre_affinity(gold: Gold) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of genres that share a game."""
    shared, a, b = (
        col(name).cast("double") for name in ("shared_games", "games", "other_games")
    )
    return (
        compute_overlaps(gold, GENRE)
        .filter(col("name") < col("other"))
        .select(
            col("name").alias("genre_a"),
            col("other").alias("genre_b"),
            "shared_games",
            (shared / (a + b - shared)).alias("jaccard"),
            (shared * col("all_games") / (a * b)).alias("lift"),
        )
    )


def summarize_store_exclusives(gold: Gold) -> DataFrame:
    """Return each store's coverage, exclusive game count and the store it overlaps with most."""
    is_other_store = col("other") != col("name")
    sort_key = when(is_other_store, struct(-col("shared_games"), "other"))
    return (
        compute_overlaps(gold, STORE)
        .groupBy(col("name").alias("store_name"))
        .agg(
            F.max("games").alias("game_count"),
            (F.max("games") / F.max("all_games")).alias("coverage"),
            F.sum("exclusive_games").alias("exclusive_games"),
            min_by("other", sort_key).alias("closest_store"),
            F.max(when(is_other_store, col("shared_games")).otherwise(0)).alias(
                "shared_games"
            ),
        )
    )


def find_frequent_platform_sets(
    gold: Gold, min_percent: float = MIN_SUPPORT_PERCENT
) -> DataFrame:
    """Find every set of platforms that at least ``min_percent`` of the games are released on."""
    baskets = materialize(collect_name_lists(gold, [PLATFORM]).select(PLATFORM.plural))
    game_count = baskets.count()
    # Lower minSupport slightly to keep itemsets exactly at the threshold; the filter is exact.
    fp_growth = FPGrowth(itemsCol=PLATFORM.plural, minSupport=0.999 * min_percent / 100)
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        100 * col("freq") >= min_percent * game_count
    )
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("platform_set"),
        size("items").alias("set_size"),
        col("freq").alias("game_count"),
        try_divide("freq", lit(game_count)).alias("support"),
    )


def build_platform_coverage_plan(gold: Gold) -> DataFrame:
    """Order platforms by greedy set cover: each adds the most games not yet covered."""
    selected = _greedy_set_cover(materialize(count_games_by_name_set(gold, PLATFORM)))
    gains = arrays_zip(
        text_array(selected), lit(list(selected.values())).cast("array<bigint>")
    )
    steps = (
        gold.pairs(PLATFORM)
        .sparkSession.tvf.inline(gains)
        .toDF("platform_name", "new_games")
    )
    step_window = Window.orderBy(
        array_position(text_array(selected), col("platform_name"))
    )
    covered = F.sum("new_games").over(step_window)
    return steps.select(
        row_number().over(step_window).alias("round_no"),
        "*",
        covered.alias("covered_games"),
        try_divide(covered, lit(sum(selected.values()))).alias("coverage"),
    )


def _greedy_set_cover(name_sets: DataFrame) -> dict[str, int]:
    """Return the names in greedy selection order, each mapped to the number of games it adds.

    One scan per selection would be slow, so each scan evaluates a predicted sequence of selections
    and gives the exact marginal gain of every name after each step. Selections are accepted up to
    and including the first mismatch, so the prediction affects only the number of scans.
    """
    selected: dict[str, int] = {}
    predicted: list[str] = []
    while True:
        counts_by_step = _count_games_by_covering_step(
            name_sets, list(selected), predicted
        )
        gains = sum(counts_by_step.values(), Counter())
        for step, predicted_name in enumerate([*predicted, None]):
            if not gains:
                return selected
            best = min(gains, key=lambda name: (-gains[name], name))
            selected[best] = gains[best]
            if best != predicted_name:
                break
            gains -= counts_by_step[step]
        expected = dict(gains) | {
            name: counts_by_step[step][name] for step, name in enumerate(predicted)
        }
        predicted = sorted(
            gains.keys() - selected, key=lambda name: (-expected[name], name)
        )[:LOOKAHEAD]


def _count_games_by_covering_step(
    name_sets: DataFrame, selected: list[str], predicted: list[str]
) -> dict[int | None, Counter]:
    """Count uncovered games per name, keyed by the first predicted step to cover them, or None."""

    def step_of(name: Column) -> Column:
        return nullifzero(array_position(text_array(predicted), name)) - 1

    counts = (
        name_sets.filter(~arrays_overlap("names", text_array(selected)))
        .withColumn("step", array_min(transform("names", step_of)))
        .select("step", explode("names").alias("name"), "games")
        .groupBy("step", "name")
        .sum("games")
    )
    counts_by_step = defaultdict(Counter)
    for step, name, game_count in counts.collect():
        counts_by_step[step][name] = game_count
    return counts_by_step
