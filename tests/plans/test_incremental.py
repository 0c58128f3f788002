import logging
import math
from datetime import date

import pytest

from ludolake.plans.incremental import history, queries
from ludolake.schemas import GOLD, GOLD_GAMES
from tests.builders import bronze, day, landed, served, update
from tests.compare import collect_sorted_rows


def test_frequently_updated_game_has_contiguous_history(spark, folder_of):
    updates = [update(n, 1, n, name="AB"[n // 100 % 2]) for n in range(1000)]
    versions_df = queries.game_attribute_history(
        spark, folder_of(bronze_updates=updates * 2)
    )

    periods_df = versions_df.select(
        "version_no", "name", "valid_from", "valid_to"
    ).orderBy("version_no")
    assert [tuple(row.values()) for row in periods_df.toArrow().to_pylist()] == [
        (n + 1, "AB"[n % 2], day(100 * n), day(100 * n + 100) if n < 9 else None)
        for n in range(10)
    ]


def test_snapshot_run_overwrites_only_affected_months(spark, folder_of, lake):
    first_batch = [update(1, 1, 0, added=5), update(2, 2, 40, added=6)]
    second_batch = [update(3, 3, 41, added=7)]
    for updates in (first_batch, second_batch):
        queries.month_end_metrics(spark, folder_of(bronze_updates=updates), lake.root)

    snapshot_df = spark.read.parquet(lake.path("silver", history.SNAPSHOT_TABLE))
    assert collect_sorted_rows(snapshot_df, "month_start", "game_id", "added") == [
        (date(2026, 1, 1), 1, 5),
        (date(2026, 2, 1), 3, 7),
    ]


def test_out_of_range_ratings_use_separate_bucket(spark, folder_of):
    records = bronze(landed(1, rating=100.0), landed(2, rating=math.inf))
    folder = folder_of(bronze_games=records, **served({"game_id": 1, "rating": 4.0}))
    drift_df = queries.load_drift(spark, folder).filter("dimension = 'rating'")
    assert collect_sorted_rows(
        drift_df, "member_name", "served", "loaded", "drift"
    ) == [
        ("4.0", 1, 0, pytest.approx((1 / 6 - 3 / 4) * math.log(2 / 9))),
        ("off scale", 0, 2, pytest.approx((5 / 6 - 1 / 4) * math.log(10 / 3))),
    ]
