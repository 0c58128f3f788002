"""Profile functional dependencies to check that the silver layer is in third normal form."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from ludolake.operators.frames import named, union_all
from ludolake.operators.joins import join_null_safe
from ludolake.schemas import DOUBLE
from ludolake.sources.scratch import materialize, materialize_and_measure

_COUNT_COLUMNS = ("group_count", "conflicting_groups", "violating_rows")

# (table, determinant, dependent). Rows identify a pair by its index in the list of all pairs.
ColumnPair = tuple[str, str, str]


def profile_functional_dependencies(
    df: DataFrame, table_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Check pairwise functional dependencies in tables defined as column subsets of ``df``.

    Rows are grouped by ``determinant``, including null. A group conflicts if its ``dependent``
    varies. ``violating_rows`` is the minimum number of rows to remove to resolve all conflicts.
    The ``verdict`` is 'unique' if every group has one row, 'fails' if any group conflicts, and
    otherwise 'holds', which indicates redundancy.

    Single-row groups cannot conflict, so each column's values are counted first and only duplicates
    are compared with other columns. This keeps near-unique columns such as ids and titles cheap.
    """
    pairs = [
        (table, *pair)
        for table, names in table_columns.items()
        for pair in permutations(names, 2)
    ]

    def to_canonical_string(name: str) -> Column:
        # Adding zero normalises -0.0 to 0.0.
        value = col(name) + 0.0 if df.schema[name].dataType == DOUBLE else col(name)
        return value.cast("string")

    string_df = df.select(
        *named({name: to_canonical_string(name) for _, name, _ in pairs})
    )
    string_df, row_count = materialize_and_measure(string_df, count("*"))
    groups = _find_multi_row_groups(string_df, row_count, pairs)
    pair_indices = df.sparkSession.range(len(pairs), numPartitions=1).toDF("pair")
    group_count = row_count - F.sum(col("size") - 1)
    pair_stats = (
        union_all(
            [groups, pair_indices.withColumns({"size": lit(1), "violating": lit(0)})]
        )
        .groupBy("pair")
        .agg(
            group_count,
            count_if(col("violating") > 0),
            F.sum("violating"),
            F.max("size"),
        )
        .toDF("pair", *_COUNT_COLUMNS, "largest")
    )
    names = array(*[lit(list(pair)) for pair in pairs])[col("pair")]
    verdict = when(col("violating_rows") > 0, "fails").when(col("largest") > 1, "holds")
    return pair_stats.select(
        *named(
            {"table_name": names[0], "determinant": names[1], "dependent": names[2]}
        ),
        *_COUNT_COLUMNS,
        verdict.otherwise("unique").alias("verdict"),
    )


def _find_multi_row_groups(
    string_df: DataFrame, row_count: int, pairs: list[ColumnPair]
) -> DataFrame:
    """Return each ``pair``'s multi-row groups with their ``size`` and ``violating`` row count."""
    duplicates = materialize(
        string_df.select(posexplode(array(*string_df.columns)).alias("column", "group"))
        .groupBy("column", "group")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
        .withColumn("column", lit(string_df.columns)[col("column")])
    )
    determinants = posexplode(lit([name for _, name, _ in pairs])).alias(
        "pair", "determinant"
    )
    # One row per group can always be kept, even if all of its dependent values differ.
    counts = (
        duplicates.select("*", determinants)
        .filter(col("column") == col("determinant"))
        .select("pair", "group", "size", lit(1).alias("agreeing"))
    )
    if candidates := list(
        _generate_candidates(string_df, row_count, duplicates, pairs)
    ):
        counts = union_all(
            [counts, _count_matching_candidates(union_all(candidates), pairs)]
        )
    violation_count = (F.max("size") - F.max("agreeing")).alias("violating")
    return counts.groupBy("pair", "group").agg(
        F.max("size").alias("size"), violation_count
    )


def _generate_candidates(
    string_df: DataFrame, row_count: int, duplicates: DataFrame, pairs: list[ColumnPair]
) -> Iterator[DataFrame]:
    """Yield each ``pair``'s values, ``group`` and ``value``, for rows that may match on both.

    Each pair is emitted in one direction only, keyed by the column with fewer duplicated rows.
    Each key column gets its own scan, so a task counts the pairs of one column rather than all.
    """
    duplicate_counts = dict(duplicates.groupBy("column").sum("size").collect())
    sorted_columns = sorted(
        duplicate_counts, key=lambda name: (duplicate_counts[name], name)
    )
    for position, key_column in enumerate(sorted_columns):
        dependent_structs = [
            struct(lit(pair_index).alias("pair"), col(dependent).alias("value"))
            for pair_index, (_, determinant, dependent) in enumerate(pairs)
            if determinant == key_column and dependent in sorted_columns[position:]
        ]
        if not dependent_structs:
            continue
        candidate_rows = string_df
        # The semi join does not affect the counts and is only worthwhile if it drops most rows.
        if duplicate_counts[key_column] < row_count / 2:
            duplicate_keys = duplicates.filter(col("column") == key_column).select(
                col("group").alias(key_column)
            )
            candidate_rows = join_null_safe(
                string_df, duplicate_keys, [key_column], "semi"
            )
        yield candidate_rows.select(
            col(key_column).alias("group"), inline(array(*dependent_structs))
        )


def _count_matching_candidates(
    candidates: DataFrame, pairs: list[ColumnPair]
) -> DataFrame:
    """Count each set of duplicate candidates as ``agreeing``, for both directions of the pair."""
    match_counts = candidates.groupBy("pair", "group", "value").agg(
        count("*").alias("agreeing")
    )
    reverse_indices = lit(
        [pairs.index((table, second, first)) for table, first, second in pairs]
    )
    reverse_pair = struct(
        reverse_indices[col("pair")].alias("pair"), col("value").alias("group")
    )
    directions = inline(array(struct("pair", "group"), reverse_pair))
    return match_counts.filter(col("agreeing") > 1).select(directions, "agreeing")
