from collections import Counter, defaultdict
from random import Random

import pytest

from ludolake.plans.discovery import queries, related, sql
from ludolake.schemas import BRONZE_GAMES
from ludolake.sources.inputs import read_input
from tests.builders import bronze, landed
from tests.compare import assert_matches_sql, name_sets, collect_sorted_rows
from tests.events import recorded

LARGE_ID_RANGE = range(60_000)


@pytest.mark.parametrize("tables", ["odd_folder", "sample_folder"])
def test_similar_games_returns_true_matches_up_to_limit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    tags_by_game = {
        game_id: tags
        for game_id, tags in name_sets(folder, "tags").items()
        if len(tags) >= 5
    }
    true_matches = {
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for left_id, left in tags_by_game.items()
        for right_id, right in tags_by_game.items()
        if left_id != right_id
        and 17 * len(left & right) >= 7 * (len(left) + len(right))
    }
    actual = collect_sorted_rows(queries.similar_games(spark, folder))

    assert actual and len(true_matches.intersection(actual)) == len(actual)
    match_counts = Counter(row[0] for row in true_matches)
    assert Counter(row[0] for row in actual) == {
        game_id: min(5, n) for game_id, n in match_counts.items()
    }


def test_identical_tag_sets_return_five_matches_per_game(spark, folder_of):
    same_tag_games = [landed(game_id, tags=list("abcde")) for game_id in range(2000)]
    hot_game_records = [landed(-1, tags=[f"tag {number}"]) for number in range(1000)]
    folder = folder_of(bronze_games=bronze(*same_tag_games, *hot_game_records))
    actual = collect_sorted_rows(queries.similar_games(spark, folder))

    assert Counter(row[0] for row in set(actual)) == dict.fromkeys(range(2000), 5)
    assert all(
        game_id != other_id and scores == [5, 1.0]
        for game_id, other_id, *scores in actual
    )


def test_splitting_hot_tags_does_not_change_pagerank(spark, odd_folder):
    bronze_df = read_input(spark, odd_folder, BRONZE_GAMES)
    scores_df = related.compute_personalized_pagerank(bronze_df, edges_per_part=8)
    assert_matches_sql(scores_df, sql.RELATED_GAMES_WALK, odd_folder)


def test_franchises_group_series_but_not_unrelated_games_with_same_title(
    spark, folder_of
):
    records = bronze(
        landed(1, name="Iron Tide II: Aftermath", genres=["War"]),
        landed(2, name=" ", genres=["Racing"]),
        landed(2, name="Iron Tide", genres=["War"], tags=["Naval"]),
        landed(3, name="THE IRON TIDE (Remade)", genres=["Action"], tags=["Naval"]),
        landed(4, name="Iron Tide Zero", genres=["War"]),
        landed(5, name="Iron Tide - Complete", genres=None),
        landed(6, name="Iron Tide", genres=["Cooking"]),
        landed(7, name="Iron Moon", genres=["War"]),
        landed(8, name=None),
        landed(9, name=None),
        landed(10, name="Paper Moon Rising"),
        landed(11, name="Paper Moon Falling"),
    )
    franchises_df = queries.franchise_grouping(
        spark, folder_of(bronze_games=records * 2)
    )

    rows = collect_sorted_rows(
        franchises_df,
        "game_id",
        "franchise_id",
        "franchise_size",
        "franchise_name",
        "kind",
    )
    kinds = ["sequel", "title", "remake", "title", "edition"]
    assert rows[:5] == [
        (n + 1, 1, 5, "Iron Tide", kind) for n, kind in enumerate(kinds)
    ]
    assert [row[:3] for row in rows[5:]] == [
        (game_id, game_id, 1) for game_id in range(6, 12)
    ]


def test_detects_planted_communities_despite_noise_and_ubiquitous_tag(spark, folder_of):
    rng = Random(1)
    communities = [[f"{theme}{number}" for number in range(6)] for theme in "abcdefgh"]

    def generate_tags(game_id: int) -> list[str | None]:
        noise_tag = rng.choice(rng.choice(communities))
        return [
            *rng.sample(communities[game_id % len(communities)], 4),
            noise_tag,
            "everywhere",
            None,
        ]

    records = [landed(game_id, tags=generate_tags(game_id)) for game_id in range(800)]
    records += [
        landed(0, tags=["rare"]),
        landed(900, tags=["alone"]),
        landed(901, tags=None),
    ]
    tags_by_theme = defaultdict(set)
    result_df = queries.tag_communities(spark, folder_of(bronze_games=bronze(*records)))
    for theme, tag in collect_sorted_rows(result_df, "theme", "tag_name"):
        tags_by_theme[theme].add(tag)

    expected = [[*communities[0], "rare"], *communities[1:], ["everywhere"], ["alone"]]
    assert sorted(map(sorted, tags_by_theme.values())) == sorted(expected)
    assert all(theme in members for theme, members in tags_by_theme.items())


@pytest.mark.parametrize(
    "name", ["similar_games", "franchise_grouping", "tag_communities"]
)
def test_empty_catalogue_returns_no_rows(spark, empty_folder, name):
    assert getattr(queries, name)(spark, empty_folder).isEmpty()


def test_detects_small_community_in_large_catalogue(spark, folder_of):
    other_games = [
        {"id": n, "tags": f'[{{"name": "x{n % 9}"}}, {{"name": "y{n % 9}"}}]'}
        for n in LARGE_ID_RANGE
    ]
    niche_games = [landed(-n, tags=list("abcd")) for n in range(1, 21)]
    result_df = queries.tag_communities(
        spark, folder_of(bronze_games=bronze(*niche_games, *other_games))
    )
    pairs = [
        (f"{letter}{number}", f"x{number}") for letter in "xy" for number in range(9)
    ]
    assert (
        collect_sorted_rows(result_df, "tag_name", "theme")
        == [(tag, "a") for tag in "abcd"] + pairs
    )


def make_games_with_overlapping_tags(num_games: int) -> list[dict]:
    rng = Random(2)

    def generate_tags(game_id: int) -> list[str]:
        return [f"t{(4 * game_id + offset) % 24}" for offset in rng.sample(range(6), 4)]

    return bronze(
        *[landed(game_id, tags=generate_tags(game_id)) for game_id in range(num_games)]
    )


def test_community_detection_iterations_do_not_shuffle_games(
    spark, folder_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_games = 10_000
    folder = folder_of(bronze_games=make_games_with_overlapping_tags(num_games))
    with recorded(spark) as metrics:
        assert len(queries.tag_communities(spark, folder).collect()) == 24
    assert sum(map(sum, metrics.shuffle_reads.values())) < 6 * 4 * num_games


def test_communities_are_unchanged_when_tags_exceed_broadcast_limit(
    spark, folder_of, monkeypatch
):
    folder = folder_of(bronze_games=make_games_with_overlapping_tags(300))
    broadcast_rows = sorted(queries.tag_communities(spark, folder).collect())
    assert 1 < len({row.theme for row in broadcast_rows}) < 24
    monkeypatch.setattr("ludolake.plans.discovery.themes.MAX_BROADCAST_TAGS", 23)
    assert sorted(queries.tag_communities(spark, folder).collect()) == broadcast_rows


def test_repeated_title_suffixes_do_not_change_stem(spark, folder_of):
    records = bronze(
        landed(1, name="Iron Tide"), landed(2, name="Iron Tide" + " II HD" * 5_000)
    )
    franchises_df = queries.franchise_grouping(spark, folder_of(bronze_games=records))
    assert collect_sorted_rows(franchises_df, "franchise_id") == [(1,), (1,)]
