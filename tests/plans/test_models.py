"""Evaluate each model on held-out games, independently of the metrics the model reports."""

from collections import Counter, defaultdict
from random import Random
from statistics import fmean

import numpy as np
import pytest

from ludolake.plans.models import (
    age_ratings,
    anomalies,
    genres,
    ports,
    queries,
    ratings,
    segments,
)
from ludolake.plans.models.training import get_model_table
from ludolake.schemas import BRONZE_GAMES
from ludolake.sources.gold import Gold
from ludolake.sources.inputs import read_input
from tests.builders import bronze, landed, served, update
from tests.compare import name_sets, collect_sorted_rows, sql_rows


def approx_reported_metric(lake, module, metric: str):
    return pytest.approx(
        get_model_table(lake, module.MODEL, "quality").read().first()[metric]
    )


def most_common_value(values) -> str:
    return Counter(values).most_common(1)[0][0]


def test_age_rating_model_beats_majority_class_baseline(
    spark, sample_folder, odd_folder, lake
):
    predictions = (
        queries.predict_age_rating(spark, sample_folder, lake.root).dropna().collect()
    )
    train_labels = [game.known_name for game in predictions if game.game_id % 5]
    test_rows = [game for game in predictions if game.held_out]

    accuracy = fmean(game.known_name == game.predicted_name for game in test_rows)
    baseline = [game.known_name for game in test_rows].count(
        most_common_value(train_labels)
    ) / len(test_rows)
    assert accuracy >= baseline + 0.05
    assert accuracy == approx_reported_metric(lake, age_ratings, "accuracy")
    new_predictions = age_ratings.score(
        read_input(spark, odd_folder, BRONZE_GAMES), lake
    ).collect()
    assert new_predictions and {game.predicted_name for game in new_predictions} <= set(
        train_labels
    )


def test_rating_model_beats_mean_baseline(spark, sample_folder, odd_folder, lake):
    predictions = (
        queries.predict_rating(spark, sample_folder, lake.root).dropna().collect()
    )
    train_mean = fmean(game.known_rating for game in predictions if game.game_id % 5)
    test_rows = [game for game in predictions if game.held_out]

    rmse = (
        fmean((game.known_rating - game.predicted_rating) ** 2 for game in test_rows)
        ** 0.5
    )
    assert (
        rmse
        <= 0.9
        * fmean((game.known_rating - train_mean) ** 2 for game in test_rows) ** 0.5
    )
    assert rmse == approx_reported_metric(lake, ratings, "rmse")
    new_predictions = collect_sorted_rows(
        ratings.score(Gold.served(spark, odd_folder), lake)
    )
    game_ids = sql_rows("SELECT DISTINCT game_id FROM served_games", odd_folder)
    assert [row[:1] for row in new_predictions] == game_ids
    assert all(0 <= row[-1] <= 5 for row in new_predictions)


def test_genre_model_beats_most_common_genre_baseline(
    spark, sample_folder, odd_folder, lake
):
    predictions = queries.suggest_genres(spark, sample_folder, lake.root).collect()
    known_genres = defaultdict(set, name_sets(sample_folder, "genres"))
    top_genre = most_common_value(
        genre
        for game_id in known_genres
        if game_id % 5
        for genre in known_genres[game_id]
    )
    test_rows = [
        game for game in predictions if game.held_out and known_genres[game.game_id]
    ]

    assert all(
        game.genre_count == len(known_genres[game.game_id]) for game in predictions
    )
    hit_rate = fmean(
        game.suggested_genre in known_genres[game.game_id] for game in test_rows
    )
    assert (
        hit_rate
        >= fmean(top_genre in known_genres[game.game_id] for game in test_rows) + 0.25
    )
    assert hit_rate == approx_reported_metric(lake, genres, "hit_rate")
    unseen_tags_df = genres.score(read_input(spark, odd_folder, BRONZE_GAMES), lake)
    assert collect_sorted_rows(unseen_tags_df) == [
        (game_id, top_genre) for game_id in name_sets(odd_folder, "tags")
    ]


def test_port_recommendations_beat_popularity_baseline(spark, sample_folder, lake):
    train_platforms = defaultdict(list)
    recommendations = defaultdict(list)
    for game_id, platform in sql_rows("FROM served_platforms", sample_folder):
        train_platforms[game_id].append(platform)
    held_out = {
        game_id: names.pop(game_id // 5 % len(names))
        for game_id, names in train_platforms.items()
        if game_id % 5 == 0 and len(names) > 1
    }
    for game_id, rank, platform in collect_sorted_rows(
        queries.recommend_ports(spark, sample_folder, lake.root)
    ):
        recommendations[game_id].append(platform)
        assert rank == len(recommendations[game_id])

    platform_counts = Counter(
        name for names in train_platforms.values() for name in names
    )
    ranking = sorted(platform_counts, key=lambda name: (-platform_counts[name], name))
    baseline = {
        game_id: [name for name in ranking if name not in train_platforms[game_id]]
        for game_id in train_platforms
    }
    for game_id, candidates in baseline.items():
        assert (
            len(recommendations[game_id])
            == len(set(recommendations[game_id]) & set(candidates))
            == len(candidates[:3])
        )
    hit_rate = fmean(
        name in recommendations[game_id] for game_id, name in held_out.items()
    )
    assert (
        hit_rate
        >= fmean(name in baseline[game_id][:3] for game_id, name in held_out.items())
        + 0.01
    )
    assert hit_rate == approx_reported_metric(lake, ports, "share_found")
    rescored_df = ports.score(Gold.served(spark, sample_folder), lake)
    new_recommendations = collect_sorted_rows(rescored_df, "game_id", "platform_name")
    assert new_recommendations and set(new_recommendations).isdisjoint(held_out.items())


def test_segments_are_compact_and_centroids_are_stored(spark, sample_folder, lake):
    games = np.array(
        collect_sorted_rows(queries.game_segments(spark, sample_folder, lake.root))
    )
    features = np.column_stack([games[:, 1], np.log(games[:, 2:5])])
    features, labels = (features - features.mean(0)) / features.std(0), games[
        :, 5
    ].astype(int) - 1
    centroids = np.array([features[labels == label].mean(0) for label in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)

    assert ((features - centroids[labels]) ** 2).sum() <= 0.42 * (features**2).sum()
    assert (squared_distances.argmin(1) == labels).mean() >= 0.9
    stored_counts = collect_sorted_rows(
        lake.table("gold", segments.SEGMENT_TABLE).read(), "segment", "game_count"
    )
    assert stored_counts == list(enumerate(np.bincount(labels), start=1))


def test_games_with_identical_features_share_a_segment(spark, folder_of):
    features = {"rating": 3.3, "playtime": 7, "ratings_count": 3, "added": 10**12}
    tables = served(
        *({"game_id": n, **features} for n in range(30)), {"game_id": 99, "rating": 4.0}
    )
    assignments = collect_sorted_rows(
        queries.game_segments(spark, folder_of(**tables)), "game_id", "segment"
    )
    assert assignments == [(game_id, 1) for game_id in range(30)]


def test_held_out_games_do_not_leak_into_training(spark, folder_of):
    def get_label(game_id: int) -> str:
        return "Seen" if game_id % 5 else "Held out"

    game_ids = range(0, 40, 2)
    bronze_records = [
        landed(
            n,
            genres=[get_label(n)],
            tags=[get_label(n)],
            esrb_rating={"name": get_label(n)},
        )
        for n in game_ids
    ]
    served_rows = [
        {
            "game_id": n,
            "rating": 2.0 if n % 5 else 5.0,
            "platforms": [get_label(n), "Z"],
        }
        for n in game_ids
    ]
    folder = folder_of(bronze_games=bronze(*bronze_records), **served(*served_rows))

    def get_distinct_predictions(query) -> list:
        return list({row[-1] for row in query(spark, folder).collect()})

    assert get_distinct_predictions(queries.predict_age_rating) == ["Seen"]
    assert get_distinct_predictions(queries.suggest_genres) == ["Seen"]
    assert get_distinct_predictions(queries.recommend_ports) == ["Seen"]
    assert get_distinct_predictions(queries.predict_rating) == [pytest.approx(2.0)]


def test_models_handle_empty_training_data(spark, folder_of):
    folder = folder_of(
        bronze_games=bronze(landed(5, tags=["Cosy"])), **served({"game_id": 1})
    )
    assert collect_sorted_rows(queries.predict_age_rating(spark, folder)) == [
        (5, "Teen", True, "Everyone")
    ]
    assert collect_sorted_rows(queries.predict_rating(spark, folder)) == [
        (1, None, False, 2.5)
    ]
    assert collect_sorted_rows(queries.suggest_genres(spark, folder)) == [
        (5, 1, True, None)
    ]
    assert collect_sorted_rows(queries.recommend_ports(spark, folder)) == []
    assert collect_sorted_rows(queries.game_segments(spark, folder)) == []
    assert collect_sorted_rows(queries.suspicious_updates(spark, folder)) == []


def test_only_injected_anomalies_are_flagged(spark, folder_of, odd_folder, lake):
    rng = Random(1)
    anomalous_values = {
        14: {"rating": 1.5},
        24: {"ratings_count": 90_000},
        34: {"ratings_count": 3},
    }
    missing_values = {
        44: {"rating": float("nan")},
        54: {"ratings_count": -1},
        64: {"rating": 0.0},
    }

    def make_update(game_id: int, step: int) -> dict:
        defaults = {"rating": rng.gauss(4, 0.03), "ratings_count": 200 + 5 * step}
        update_no = 10 * game_id + step
        return update(
            update_no,
            game_id,
            step,
            **defaults | (anomalous_values | missing_values).get(update_no, {}),
        )

    updates = [make_update(game_id, step) for game_id in range(80) for step in range(5)]
    scored_df = queries.suspicious_updates(
        spark, folder_of(bronze_updates=updates * 2), lake.root
    )

    assert scored_df.count() == len(updates)
    assert collect_sorted_rows(
        scored_df.filter("is_suspicious"), "update_no", "reason"
    ) == [
        (14, "rating fell"),
        (24, "ratings_count rose"),
        (34, "ratings_count fell"),
    ]
    new_scores = collect_sorted_rows(
        anomalies.score(read_input(spark, odd_folder, "bronze_updates"), lake), "score"
    )
    assert new_scores and np.isfinite(new_scores).all()


def test_age_rating_model_learns_rare_predictive_tag_in_large_catalogue(
    spark, folder_of
):
    common_games = [
        landed(game_id, tags=[f"tag {game_id % 50}"]) for game_id in range(60_000)
    ]
    rare_games = [
        landed(-game_id, tags=["Gore"], esrb_rating={"name": "Mature"})
        for game_id in range(1, 51)
    ]
    predictions_df = queries.predict_age_rating(
        spark, folder_of(bronze_games=bronze(*common_games, *rare_games))
    )
    assert predictions_df.filter("known_name <> predicted_name").isEmpty()


def test_rare_genre_affects_predicted_rating(spark, folder_of):
    common_games = [
        {"game_id": game_id, "rating": 2.0 + game_id % 2} for game_id in range(60_000)
    ]
    rare_games = [
        {"game_id": -game_id, "rating": 5.0, "genres": ["Gem"]}
        for game_id in range(1, 51)
    ]
    predictions_df = queries.predict_rating(
        spark, folder_of(**served(*common_games, *rare_games))
    )
    assert predictions_df.filter("predicted_rating > 4.5").count() == len(rare_games)
