"""Test the cube of dashboard filter combinations. All game data is synthetic."""

from datetime import date

import pytest

from ludolake.operators import ordering
from ludolake.plans.dashboard import queries, sql
from tests.builders import served
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.events import recorded


def game(number: int, **fields) -> dict:
    return {
        "game_id": number,
        "released": date(2000 + number % 5, 1, 1),
        "rating": 1 + number % 37 / 10,
        "genres": [f"genre {(number + offset) % 4}" for offset in range(3)],
        "platforms": [f"platform {(number + offset) % 3}" for offset in range(2)],
    } | fields


@pytest.mark.parametrize("rows_per_task", [1, ordering.ROWS_PER_TASK])
def test_cube_matches_sql_with_edge_cases_and_skew(
    spark, folder_of, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    skewed_games = [
        game(game_id, released=None, rating=4.0) for game_id in range(1_000, 1_700)
    ]
    edge_cases = [
        *[game(1)] * 3,
        game(2, released=None),
        game(3, esrb_name="Mature", rating=None),
        game(4, released=date(1990, 1, 1), rating=0.0),
        game(-1, genres=[]),
        game(-2, genres=["unrated"], rating=None, released=None),
    ]
    folder = folder_of(**served(*map(game, range(900)), *skewed_games, *edge_cases))
    assert_matches_sql(queries.filter_cube(spark, folder), sql.FILTER_CUBE, folder)


def test_grand_total_includes_null_age_rating_and_excludes_null_id(spark, folder_of):
    tables = served(
        {"game_id": 1, "esrb_name": None, "rating": 2.0}, {"game_id": 2, "rating": 5.0}
    )
    tables["served_games"].append({"game_id": None, "esrb_name": "Teen", "rating": 1.0})
    cells = collect_sorted_rows(queries.filter_cube(spark, folder_of(**tables)))
    totals = {cell[2:] for cell in cells if cell[:2] == (None, None)}
    assert totals == {(None, None, 2, 2.0), ("Teen", None, 1, 5.0)}


def test_ratings_are_shuffled_before_cube_expansion(spark, folder_of, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    games = [game(game_id) for game_id in range(1_000)]
    with recorded(spark) as metrics:
        queries.filter_cube(spark, folder_of(**served(*games))).collect()
    assert sum(map(sum, metrics.shuffle_reads.values())) < 35 * len(games)


def test_games_with_same_year_and_rating_are_distributed_across_tasks(
    spark, folder_of, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    games = [
        game(game_id, released=date(2020, 1, 1), rating=4.0)
        for game_id in range(10_000)
    ]
    with recorded(spark) as metrics:
        queries.filter_cube(spark, folder_of(**served(*games))).collect()
    large_shuffles = [
        counts for counts in metrics.shuffle_reads.values() if sum(counts) >= len(games)
    ]
    assert large_shuffles and all(
        max(counts) < sum(counts) / 3 for counts in large_shuffles
    )
