"""Test that range-bucketed windows match standard windows regardless of bucket boundaries."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import coalesce, lit

from ludolake.operators import ordering
from tests.compare import collect_sorted_rows

HOT_KEY = 20


@pytest.fixture(scope="module")
def events() -> list[tuple[int, int, int | None]]:
    rng = Random(1)
    keys = [HOT_KEY if step % 3 == 0 else rng.randrange(60) for step in range(1800)]
    return sorted(
        (key, step, rng.choice([None, 1, 5])) for step, key in enumerate(keys)
    )


@pytest.fixture(scope="module")
def sliced(spark, events):
    df = spark.createDataFrame(
        Random(2).sample(events, len(events)), "key int, step int, n int"
    )
    return ordering.with_range_buckets(df, ["key", "step"])


def test_hot_key_is_distributed_across_buckets(sliced, events):
    bucket_sizes = [
        size for _, size in sliced.groupBy(ordering.SLICE).count().collect()
    ]
    assert sum(bucket_sizes) == len(events)
    assert max(bucket_sizes) < len(events) / 12


def test_lag_and_lead_cross_bucket_boundaries(sliced, events):
    expected = []
    for _, group in groupby(events, key=lambda event: event[0]):
        steps = [step for _, step, _ in group]
        expected += zip(steps, [None, *steps], [*steps[1:], None], strict=False)
    lag_df = ordering.with_previous(sliced, "key", ["step"], ["step"])
    lag_lead_df = ordering.with_next(lag_df, "key", ["step"], ["step"])
    assert collect_sorted_rows(
        lag_lead_df, "step", "previous.step", "next.step"
    ) == sorted(expected)


def test_running_totals_cross_bucket_boundaries(sliced, events):
    def sum_up_to(key: int, max_step: int) -> int:
        return sum(
            n or 0
            for event_key, step, n in events
            if event_key == key and step <= max_step
        )

    totals_df = ordering.with_running_totals(
        sliced, coalesce("n", lit(0)), ["step"], ["key"]
    )
    expected = [
        (step, sum_up_to(key, step), sum_up_to(key, len(events)))
        for key, step, _ in events
    ]
    assert collect_sorted_rows(
        totals_df, "step", "running_total", "key_total"
    ) == sorted(expected)


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
def test_row_numbers_are_dense_and_in_code_point_order(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    names = [
        f"{prefix}{n}"
        for prefix in ("", " ", '"', "\\", "Ａ", "\U0001f3ae")
        for n in range(90)
    ]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    numbered_df = ordering.with_row_numbers(df, "number", ["name"])
    assert collect_sorted_rows(numbered_df, "number", "name") == list(
        enumerate(sorted(names), start=1)
    )
