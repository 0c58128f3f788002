"""Test functional dependency profiling against brute-force counts. All rows are synthetic."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from ludolake.plans.quality.dependencies import profile_functional_dependencies
from tests.compare import collect_sorted_rows
from tests.events import recorded

SCHEMA = "id long, title string, rating double, tba boolean, tier string"
NAMES = ("id", "title", "rating", "tba", "tier")
TABLES = {"games": ("id", "title", "tba", "tier"), "metrics": ("id", "rating", "tier")}


def games(count: int) -> list[tuple]:
    return [
        (n, f"Game {n}", n % 6 / 2, n % 2 == 0, f"tier {n % 3}") for n in range(count)
    ]


def brute_force_dependency_stats(
    rows: list[tuple], determinant: str, dependent: str
) -> tuple:
    groups = defaultdict(Counter)
    for row in rows:
        groups[row[NAMES.index(determinant)]][row[NAMES.index(dependent)]] += 1
    violation_counts = [
        group.total() - max(group.values()) for group in groups.values()
    ]
    status = (
        "fails"
        if any(violation_counts)
        else "holds" if len(groups) < len(rows) else "unique"
    )
    return len(groups), sum(map(bool, violation_counts)), sum(violation_counts), status


CASES = {
    "empty": [],
    "one row": games(1),
    "only nulls": [(None,) * 5] * 3,
    "every row twice": games(12) * 2,
    "a few shared ids and titles": [
        *games(40),
        (1, "Game 1", 0.5, False, "tier 1"),
        (2, "game 2", -0.0, None, "tier 0"),
        (50, "Game 3", None, False, ""),
        (None, None, None, True, None),
        (None, None, 0.0, False, None),
        (None, "", 0.0, True, "null"),
    ],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_stats_match_brute_force_for_every_column_pair(spark, rows):
    expected = [
        (table, *pair, *brute_force_dependency_stats(rows, *pair))
        for table, columns in TABLES.items()
        for pair in permutations(columns, 2)
    ]
    result_df = profile_functional_dependencies(
        spark.createDataFrame(rows, SCHEMA), TABLES
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_unique_values_are_not_shuffled_for_every_column_pair(spark):
    rows = games(3_000) + games(5)
    with recorded(spark) as metrics:
        profile_functional_dependencies(
            spark.createDataFrame(rows, SCHEMA), TABLES
        ).collect()
    assert sum(map(sum, metrics.shuffle_reads.values())) < 3 * len(rows)
