"""Helpers for joining gold games to their pair (bridge) tables.

The join key is always the game, never the name, so popular names do not cause skew. Where names
must be combined with each other, a game's pairs are collected into a set whose size is bounded by
the dimension's cardinality.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from ludolake.operators.frames import named, union_all
from ludolake.schemas import DIMENSIONS, Dimension
from ludolake.sources.gold import Gold

MEMBER_KEY = ("dimension", "member_name")


def count_game_versions(games: DataFrame, *columns: str | Column) -> DataFrame:
    """Count the rows per ``game_id`` and distinct combination of ``columns``, as ``copies``.

    With low-cardinality columns, this keeps a game with many rows from becoming a hot key.
    """
    return games.groupBy("game_id", *columns).agg(count("*").alias("copies"))


def rows_and_games(games: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
    """Return ``columns`` of every row, plus one summary row per game for counting games.

    The summary row is flagged ``is_game`` and holds only the ``aggregates`` over the game's rows.
    No step needs all rows of a game in one task, so a skewed join on the result can be split.
    """
    detail_rows = games.select("game_id", lit(False).alias("is_game"), *columns)
    summary_rows = games.groupBy("game_id").agg(
        lit(True).alias("is_game"), *named(aggregates)
    )
    return union_all([detail_rows, summary_rows])


def to_member_schema(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert a table to the common schema: ``dimension``, ``member_name``, ``member_id``."""
    renames = {dimension.name_column: "member_name", dimension.id_column: "member_id"}
    return df.withColumnsRenamed(renames).select(
        lit(dimension.name).alias("dimension"), "*"
    )


def union_member_pairs(
    gold: Gold, dimensions: Iterable[Dimension] = DIMENSIONS
) -> DataFrame:
    """Union the pair tables into one with ``dimension``, ``game_id`` and ``member_name``."""
    return union_all(
        to_member_schema(gold.pairs(dimension), dimension) for dimension in dimensions
    )


def deduplicate_pairs_by_game(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, partitioned so that a join on ``game_id`` needs no further shuffle."""
    return pairs.repartition("game_id").distinct()


def collect_name_lists(
    gold: Gold, dimensions: Sequence[Dimension], **aggregates: Column
) -> DataFrame:
    """Return one row per game in any of the pair tables, with an array of names per dimension.

    Additional ``aggregates`` are computed over each game's pairs.
    """
    name_lists = [collect_set(dim.name_column).alias(dim.plural) for dim in dimensions]
    # A game has few pairs, so map-side aggregation would cost a sort and save little.
    by_game = union_all(map(gold.pairs, dimensions)).repartition("game_id")
    return by_game.groupBy("game_id").agg(*name_lists, *named(aggregates))


def collect_complete_name_lists(
    gold: Gold, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Like :func:`collect_name_lists`, but keep only games with a name in every dimension."""
    non_empty_checks = [size(dimension.plural) > 0 for dimension in dimensions]
    return collect_name_lists(gold, dimensions).filter(reduce(and_, non_empty_checks))


def count_games_by_name_set(gold: Gold, dimension: Dimension) -> DataFrame:
    """Count the ``games`` for each distinct sorted set of ``names``."""
    names = sort_array(dimension.plural).alias("names")
    return (
        collect_name_lists(gold, [dimension])
        .groupBy(names)
        .agg(count("*").alias("games"))
    )


def explode_names(df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Explode the name lists into one row per name, or per combination of names."""
    for dimension in dimensions:
        df = df.withColumn(dimension.name_column, explode(dimension.plural))
    return df


def explode_names_with_rollup(df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Like :func:`explode_names`, with an extra null name per dimension for its rollup."""
    rollup_lists = {
        dim.plural: append_rollup_null(col(dim.plural)) for dim in dimensions
    }
    return explode_names(df.withColumns(rollup_lists), *dimensions)


def append_rollup_null(names: Column) -> Column:
    """Append the null that marks the rollup over all names, treating a null array as empty."""
    return array_append(coalesce(names, array()), lit(None))
