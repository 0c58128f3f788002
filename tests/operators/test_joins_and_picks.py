import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, sequence

from ludolake.operators.joins import join_lookup, join_null_safe
from ludolake.operators.masks import MAX_CHOICES, build_bitmask, explode_bitmask
from ludolake.operators.picks import first_per_key, last_per_key, top_n_per_group
from tests.compare import get_physical_plan, collect_sorted_rows


def test_skew_join_applies_when_lookup_is_aggregated_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 1) AS key", "id"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), "key")
    totals_df = joined_df.agg(count("*"), F.max("id"), F.max("count"))

    assert tuple(totals_df.collect()[0]) == (60_000, 59_999, 57_000)
    assert "skew=true" in get_physical_plan(totals_df)


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, "a"), (1, "b")], "key int, mine string")
    right_df = spark.createDataFrame([(None, "c"), (2, "d")], "key int, theirs string")
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"])) == [
        (None, "a", "c")
    ]


def test_first_and_last_per_key_return_whole_rows_with_nulls_first(spark):
    rows = [(1, None, "undated"), (1, 1, "early"), (1, 2, None), (None, 1, "keyless")]
    df = spark.createDataFrame(rows, "key int, step int, note string")
    assert collect_sorted_rows(first_per_key(df, ["key"], ["step"])) == [
        rows[3],
        rows[0],
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["step"])) == [
        rows[3],
        rows[2],
    ]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_df = top_n_per_group(df, ["key"], [desc("id")], 2)
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "2, Partial" in get_physical_plan(top_df)


def test_bitmask_round_trips_first_and_last_choice(spark):
    choices = [0, *range(1, MAX_CHOICES - 1), 0]
    mask_df = spark.range(1).select(
        build_bitmask(choices, lambda n: col("id") == n).alias("mask")
    )
    positions = sequence(lit(1), lit(MAX_CHOICES))
    assert collect_sorted_rows(
        explode_bitmask(mask_df, "mask", positions, "place")
    ) == [(1,), (MAX_CHOICES,)]
    with pytest.raises(ValueError, match="at most"):
        build_bitmask([*choices, 0], lit)
