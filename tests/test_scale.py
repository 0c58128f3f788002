"""Scalability tests for queries on a large, skewed catalogue."""

from datetime import date

import pytest

from ludolake.operators import ordering
from ludolake.registry import QUERIES
from tests.builders import served, write_input_tables
from tests.compare import assert_matches_sql
from tests.events import recorded
from tests.test_against_sql import get_reference_sql

HOT_KEY_ROWS = 20_000

# Partition sizes and join thresholds, scaled down so joins split as they would on a cluster.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_game_folder(tmp_path_factory) -> str:
    def make_row(index: int) -> dict:
        game_id = index if index % 3 else 0
        values = {
            "rating": 1 + index / HOT_KEY_ROWS,
            "playtime": index,
            "released": date(2020, 1, 1),
        }
        return {"game_id": game_id, "genres": [f"genre {game_id % 7}"], **values}

    match_all_filter = {"state_id": 1} | dict.fromkeys(
        ["genre", "platform", "esrb", "year_release"], "%"
    )
    tables = served(*map(make_row, range(3 * HOT_KEY_ROWS)))
    return write_input_tables(
        tmp_path_factory.mktemp("hot"), filter_states=[match_all_filter], **tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "kpis",
        "state_kpis",
        "filter_cube",
        "approx_genre_kpis",
        "scatter_sample",
        "rating_playtime_correlation",
        "playtime_outliers",
    ],
)
def test_hot_key_is_not_shuffled_to_a_single_task(
    spark, hot_game_folder, configure, monkeypatch, name
):
    configure(SMALL_PARTITION_SETTINGS)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1_000)
    with recorded(spark) as execution:
        QUERIES[name](spark, hot_game_folder).collect()
    large_stages = [
        row_counts
        for row_counts in execution.shuffle_reads.values()
        if sum(row_counts) >= 2 * HOT_KEY_ROWS
    ]
    assert large_stages
    for row_counts in large_stages:
        assert max(row_counts) < max(
            HOT_KEY_ROWS, 3 * sum(row_counts) / len(row_counts)
        )


@pytest.mark.parametrize(
    "name", ["weighted_game_ranking", "api_field_census", "kpis", "filter_cube"]
)
def test_partitioned_ordering_matches_reference_sql(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), get_reference_sql(name), odd_folder
    )
