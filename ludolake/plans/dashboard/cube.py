"""Game count and median rating for every combination of single-value drop-down filters."""

from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ludolake.functions.numbers import positive_or_null
from ludolake.operators import ordering
from ludolake.operators.frames import union_all
from ludolake.operators.joins import join_lookup, join_null_safe
from ludolake.operators.pairs import (
    collect_complete_name_lists,
    count_game_versions,
    explode_names_with_rollup,
)
from ludolake.operators.quantiles import Histogram
from ludolake.schemas import GENRE, PLATFORM
from ludolake.sources.gold import Gold
from ludolake.sources.scratch import materialize_and_measure

DIMENSION_FILTER_COLUMNS = ("genre_name", "platform_name")
ROW_FILTER_COLUMNS = ("esrb_name", "release_year")
CELL_KEYS = (*DIMENSION_FILTER_COLUMNS, *ROW_FILTER_COLUMNS)

# Every subset of the row filter columns; omitted columns are rolled up to "all".
GROUPING_SETS = [
    subset for size in range(3) for subset in combinations(ROW_FILTER_COLUMNS, size)
]

# Rows that differ on these keys never contribute to the same count in a finest-grain cell.
SKEW_KEYS = (*ROW_FILTER_COLUMNS, "value")

# Each row fans out to dozens of cells, so this many rows are enough to justify a task.
MIN_ROWS_PER_TASK = 500


def filter_cube(gold: Gold) -> DataFrame:
    """Return one row per non-empty cube cell; a null cell key means "all".

    Ratings are counted at the finest grain and rolled up from those counts. Both steps fan out, so
    the rows are first repartitioned by keys that let each task aggregate locally. Games are
    deduplicated per grouping set before the join to their names, so their counts are additive.
    """
    year = F.year("released").alias("release_year")
    rating = positive_or_null("rating").alias("value")
    games = gold.games.select("game_id", "esrb_name", year, rating)
    name_lists = collect_complete_name_lists(gold, [GENRE, PLATFORM])
    key_counts, row_count = materialize_and_measure(
        games.groupBy(*SKEW_KEYS).count(), coalesce(F.sum("count"), lit(0))
    )
    num_partitions = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        len(GROUPING_SETS) * num_partitions, row_count // MIN_ROWS_PER_TASK + 1
    )

    def aggregate_by_cell(df: DataFrame, aggregate: Column, *keys: str) -> DataFrame:
        return (
            explode_names_with_rollup(df, GENRE, PLATFORM)
            .groupBy(*CELL_KEYS, *keys)
            .agg(aggregate)
        )

    distinct_games = join_lookup(
        _expand_grouping_sets(games, "game_id").distinct(), name_lists, "game_id"
    )
    game_counts = aggregate_by_cell(distinct_games, count("*").alias("games"))
    rated = join_lookup(
        count_game_versions(games.dropna(subset=["value"]), *SKEW_KEYS),
        name_lists,
        "game_id",
    )
    salted = _salt_skewed_keys(
        rated, key_counts, row_count // num_tasks + 1
    ).repartition(num_tasks, *SKEW_KEYS, "lane")
    rating_counts = aggregate_by_cell(
        salted, F.sum("copies").alias("weight"), "value", "lane"
    )

    # A genre-platform pair holds up to 1/4 of the counts. Salting cuts that to one task's share.
    value_salt = pmod(xxhash64("value"), lit(num_tasks // 4 + 1))
    counts = union_all([game_counts, rating_counts]).withColumn("band", value_salt)
    # Sorting keeps a cell's counts together, so they compress far better in the final shuffle.
    by_names = counts.repartition(
        num_tasks, *DIMENSION_FILTER_COLUMNS, "band"
    ).sortWithinPartitions(*CELL_KEYS)
    passthrough_columns = (
        *DIMENSION_FILTER_COLUMNS,
        "band",
        "value",
        "weight",
        "games",
    )
    expanded = _expand_grouping_sets(
        by_names, *passthrough_columns, unless=col("games").isNotNull()
    )
    histogram = replace(
        Histogram.of(expanded, (*CELL_KEYS, "band"), sums=["games"]), keys=CELL_KEYS
    )
    if histogram.distinct_values <= ordering.ROWS_PER_TASK:
        # Spark would otherwise size the ranking tasks by compressed bytes, giving each too many rows.
        by_cell = histogram.counts.repartition(
            min(num_tasks, num_partitions), *CELL_KEYS
        )
        histogram = replace(histogram, counts=by_cell)
    cells = histogram.medians(F.sum("games").alias("games"))
    return cells.toDF(*CELL_KEYS, "game_count", "median_rating")


def _salt_skewed_keys(
    rated: DataFrame, key_counts: DataFrame, rows_per_task: int
) -> DataFrame:
    """Add a salt column, ``lane``, that splits keys with more than ``rows_per_task`` rows by game.

    There are fewer skewed keys than tasks, so they are broadcast.
    """
    num_salts = ceil(col("count") / rows_per_task).alias("lanes")
    skewed_keys = key_counts.select(*SKEW_KEYS, num_salts).filter(col("lanes") > 1)
    salt = pmod(xxhash64("game_id"), coalesce("lanes", lit(1)))
    return join_null_safe(rated, broadcast(skewed_keys), SKEW_KEYS, "left").withColumn(
        "lane", salt
    )


def _expand_grouping_sets(
    df: DataFrame, *columns: str, unless: Column | bool = False
) -> DataFrame:
    """Emit each row once per grouping set; ``unless`` marks rolled-up rows to pass through as is.

    Rows without a release year are excluded from grouping sets that include the year.
    """

    def build_struct(grouping_set: tuple[str, ...]) -> Column:
        keys = [
            when(lit(name in grouping_set), col(name)).alias(name)
            for name in ROW_FILTER_COLUMNS
        ]
        has_required_year = col("release_year").isNotNull() | lit(
            "release_year" not in grouping_set
        )
        is_included = when(lit(unless), grouping_set == ROW_FILTER_COLUMNS).otherwise(
            has_required_year
        )
        return struct(*keys, is_included.alias("belongs"))

    return df.select(*columns, inline(array(*map(build_struct, GROUPING_SETS)))).filter(
        "belongs"
    )
