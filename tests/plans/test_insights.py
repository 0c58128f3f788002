"""Test analyses with no reference SQL against brute-force results and their error bounds."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from ludolake.plans.insights import queries
from ludolake.plans.shared_sql import GENRE_PAIRS, LISTED_GAMES, PLATFORM_PAIRS
from tests.builders import bronze, landed, served
from tests.compare import name_sets, collect_sorted_rows, sql_rows

GAME_PLATFORM_JOIN = f"served_games JOIN {PLATFORM_PAIRS} USING (game_id)"
GAME_PLATFORM_GENRE_JOIN = f"{GAME_PLATFORM_JOIN} JOIN {GENRE_PAIRS} USING (game_id)"


@pytest.fixture(params=["odd_folder", "empty_folder", "sample_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def values_by_key(query: str, folder: str) -> dict[tuple, list]:
    """Run a query and group the values of its last column by the preceding columns."""
    groups = defaultdict(list)
    for *key, value in sql_rows(query, folder):
        groups[tuple(key)].append(value)
    return groups


def get_positive_metric_values(
    group_column: str, source: str, folder: str
) -> dict[tuple, list]:
    """Return the positive game metric values in `source`, grouped by `group_column` and metric."""
    metric_queries = [
        f"SELECT {group_column}, '{metric}', {metric} FROM {source} WHERE {metric} > 0"
        for metric in ("rating", "playtime", "added")
    ]
    return values_by_key(" UNION ALL ".join(metric_queries), folder)


def assert_near_rank(
    estimate: float | None, values: list, rank: float, tolerance: float
) -> None:
    assert (estimate is None) == (not values)
    assert sum(value < estimate for value in values) <= (rank + tolerance) * len(values)
    assert sum(value <= estimate for value in values) >= (rank - tolerance) * len(
        values
    )


def test_genre_kpis_are_within_error_bounds(spark, folder):
    games_by_genre = values_by_key(
        f"SELECT DISTINCT genre_name, game_id FROM {GAME_PLATFORM_GENRE_JOIN}", folder
    )
    genre_fanout_join = f"JOIN (SELECT game_id FROM {GENRE_PAIRS}) USING (game_id)"
    values = get_positive_metric_values(
        "genre_name", f"{GAME_PLATFORM_GENRE_JOIN} {genre_fanout_join}", folder
    )
    estimates = collect_sorted_rows(queries.approx_genre_kpis(spark, folder))

    assert [row[:1] for row in estimates] == list(games_by_genre)
    for genre, game_count, rating, playtime in estimates:
        assert game_count == pytest.approx(len(games_by_genre[genre,]), rel=0.05, abs=2)
        assert_near_rank(rating, values[genre, "rating"], 0.5, 0.01)
        assert_near_rank(playtime, values[genre, "playtime"], 0.5, 0.01)


def test_metric_quantiles_are_within_error_bounds(spark, folder):
    values = get_positive_metric_values("platform_name", GAME_PLATFORM_JOIN, folder)
    estimates = collect_sorted_rows(queries.approx_metric_quantiles(spark, folder))

    assert [row[:3] for row in estimates] == [
        (*key, len(group)) for key, group in values.items()
    ]
    for platform, metric, _, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for quantile, rank in zip(quantiles, (0.25, 0.5, 0.75, 0.99), strict=True):
            assert_near_rank(quantile, values[platform, metric], rank, 0.005)


def test_sketch_rollup_counts_distinct_games(spark, folder):
    query = f"""SELECT DISTINCT unnest(['genre', 'platform', 'year', 'all']),
        unnest([genre_name, platform_name, coalesce(year(released)::VARCHAR, 'undated'), 'all']),
        game_id FROM {GAME_PLATFORM_GENRE_JOIN}"""
    exact_counts = {
        group: len(games) for group, games in values_by_key(query, folder).items()
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.approx_rollup_counts(spark, folder))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_frequent_tags_include_common_and_exclude_rare_tags(spark, folder):
    exact_counts = Counter(
        tag for tags in name_sets(folder, "tags").values() for tag in tags
    )
    error_bound = exact_counts.total() / 1000
    estimates = dict(collect_sorted_rows(queries.approx_frequent_tags(spark, folder)))

    assert {
        tag for tag, count in exact_counts.items() if count >= 2 * error_bound
    } <= estimates.keys()
    for tag, count in estimates.items():
        assert exact_counts[tag] >= error_bound >= abs(count - exact_counts[tag])


def test_coverage_plan_matches_greedy_set_cover(spark, folder):
    games_by_platform = values_by_key(
        "SELECT platform_name, game_id FROM served_platforms", folder
    )
    uncovered = {name: set(games) for (name,), games in games_by_platform.items()}
    gains = {}
    while any(uncovered.values()):
        best_platform = min(uncovered, key=lambda name: (-len(uncovered[name]), name))
        gains[best_platform] = len(uncovered[best_platform])
        uncovered = {
            name: games - uncovered[best_platform] for name, games in uncovered.items()
        }

    steps = enumerate(zip(gains, accumulate(gains.values()), strict=True), start=1)
    assert collect_sorted_rows(queries.platform_coverage_plan(spark, folder)) == [
        (step, name, gains[name], covered, covered / sum(gains.values()))
        for step, (name, covered) in steps
    ]


def test_platform_set_at_min_support_is_frequent(spark, folder_of):
    platforms = ["AB"] * 7 + ["AC"] * 6 + ["A"] * 687
    tables = served(
        *({"game_id": n, "platforms": names} for n, names in enumerate(platforms))
    )
    itemsets_df = queries.frequent_platform_sets(spark, folder_of(**tables))
    assert collect_sorted_rows(itemsets_df, "platform_set", "game_count") == [
        ("A", 700),
        ("A|B", 7),
        ("B", 7),
    ]


def test_sample_is_stratified_by_age_rating(spark, folder):
    points = sql_rows(
        f"""SELECT DISTINCT esrb_name, game_id, rating, playtime FROM {LISTED_GAMES}
        WHERE rating > 0 AND playtime > 0""",
        folder,
    )
    sample = collect_sorted_rows(queries.scatter_sample(spark, folder))

    assert len({row[:4] for row in sample}.intersection(points)) == len(sample)
    for age_rating, count in Counter(point[0] for point in points).items():
        sampled_rows = [row for row in sample if row[0] == age_rating]
        assert [row[4] for row in sampled_rows] == [count / min(count, 500)] * min(
            count, 500
        )
        for col_index in (1, 2, 3):
            median = sorted(row[col_index] for row in sampled_rows)[
                len(sampled_rows) // 2
            ]
            assert_near_rank(
                median, [p[col_index] for p in points if p[0] == age_rating], 0.5, 0.12
            )


def test_sample_is_independent_of_row_order(spark, folder_of):
    games = [{"game_id": n, "rating": 3.0, "playtime": 1 + n % 9} for n in range(800)]
    orderings = (games, Random(1).sample(games, len(games)))
    folders = [folder_of(**served(*ordering)) for ordering in orderings]
    first, second = (
        collect_sorted_rows(queries.scatter_sample(spark, folder)) for folder in folders
    )
    assert len(first) == 500 and first == second


def test_library_count_sums_can_exceed_bigint_range(spark, folder_of):
    statuses = {"owned": 3 * 2**61, "beaten": 2**61}
    folder = folder_of(
        bronze_games=bronze(*(landed(n, added_by_status=statuses) for n in (1, 2)))
    )
    shares = collect_sorted_rows(
        queries.library_status_by_genre(spark, folder), "status", "libraries", "share"
    )
    assert shares == [("beaten", 2**62, 0.25), ("owned", 3 * 2**62, 0.75)]
