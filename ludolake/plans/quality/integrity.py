"""Validate the gold tables before they are published."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ludolake.operators.frames import union_all
from ludolake.schemas import DIMENSIONS, GOLD_GAMES, MAX_RATING, Dimension
from ludolake.sources.gold import SERVING_INPUT_NAMES, Gold


def check_integrity(
    gold: Gold, dimension_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count the violations of each check on each table. Violations are reported, never raised.

    The four tables are unioned and aggregated by game to check all references between them at once.
    """
    game_flags = gold.games.select(
        "game_id",
        lit(True).alias("rows"),
        (~col("rating").between(0, MAX_RATING)).alias("bad_ratings"),
        (col("playtime") < 0).alias("bad_playtimes"),
    )
    flags = union_all(
        [
            game_flags,
            *[
                _build_pair_flags(gold, dim, dimension_tables[dim])
                for dim in DIMENSIONS
            ],
        ]
    )
    per_game = flags.groupBy("game_id").agg(
        *[count_if(n).alias(n) for n in flags.columns[1:]]
    )

    game_exists = col("rows") > 0
    checks = [
        _build_check_result(GOLD_GAMES, "repeated_id", count_if(col("rows") > 1)),
        _build_check_result(GOLD_GAMES, "rating_range", F.sum("bad_ratings")),
        _build_check_result(GOLD_GAMES, "negative_playtime", F.sum("bad_playtimes")),
    ]
    for dimension in DIMENSIONS:
        pair_count = col(dimension.plural)
        checks += [
            _build_check_result(
                GOLD_GAMES,
                f"no_{dimension.name}",
                count_if(game_exists & (pair_count == 0)),
            ),
            _build_check_result(
                dimension.pair_table, "orphan", F.sum(when(~game_exists, pair_count))
            ),
            _build_check_result(
                dimension.pair_table,
                "unknown_name",
                F.sum(f"unknown_{dimension.plural}"),
            ),
        ]
    results = per_game.select(inline(array(*checks)))
    return results.withColumn("passed", col("violations") == 0)


def _build_pair_flags(
    gold: Gold, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    joined = gold.pairs(dimension).join(dimension_df, dimension.name_column, "left")
    return joined.select(
        "game_id",
        lit(True).alias(dimension.plural),
        col(dimension.id_column).isNull().alias(f"unknown_{dimension.plural}"),
    )


def _build_check_result(table_name: str, check_name: str, violations: Column) -> Column:
    return struct(
        lit(SERVING_INPUT_NAMES[table_name]).alias("table_name"),
        lit(check_name).alias("check_name"),
        coalesce(violations, lit(0)).alias("violations"),
    )
