import re
from datetime import date

import pytest

from ludolake.operators.masks import MAX_CHOICES
from ludolake.plans.dashboard import queries, sql
from ludolake.plans.dashboard.selection import Filters
from ludolake.schemas import DIMENSIONS
from ludolake.sources.inputs import input_path
from ludolake.sources.tables import TableError
from tests.builders import served
from tests.compare import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    sql_rows,
)


def build_dataset_queries(state_id: int) -> dict[str, str]:
    """Build SQL for each filtered dashboard dataset from the queries covering all saved states."""

    def build_query(columns: str, source_query: str, condition: str = "true") -> str:
        return f"SELECT {columns} FROM ({source_query}) WHERE state_id = {state_id} AND {condition}"

    matrix_keys = "genre_name, platform_name"
    return {
        "kpis": build_query("* EXCLUDE state_id", sql.STATE_KPIS),
        "genre_platform_matrix": build_query(
            f"{matrix_keys}, game_count", sql.STATE_MATRICES
        ),
        "rating_by_genre_platform": build_query(
            f"{matrix_keys}, median_rating",
            sql.STATE_MATRICES,
            "median_rating IS NOT NULL",
        ),
        "games_per_year": build_query(
            "bucket::INTEGER AS release_year, game_count",
            sql.STATE_HISTOGRAMS,
            "chart = 'year'",
        ),
        "rating_dist": build_query(
            "bucket::DECIMAL AS rating_bucket, game_count",
            sql.STATE_HISTOGRAMS,
            "chart = 'rating'",
        ),
        "rating_vs_playtime": build_query("* EXCLUDE state_id", sql.STATE_SCATTER),
        "top_games": build_query("* EXCLUDE (state_id, game_id)", sql.STATE_TOP_GAMES),
        **{
            f"top_{dimension.plural}": build_query(
                f"member_name AS {dimension.name_column}, game_count",
                sql.STATE_TOP_MEMBERS,
                f"dimension = '{dimension.name}'",
            )
            for dimension in DIMENSIONS
        },
    }


def load_saved_filters(state_id: int, folder: str) -> Filters:
    return Filters(
        *sql_rows(f"FROM filter_states WHERE state_id = {state_id}", folder)[0][1:]
    )


@pytest.mark.parametrize("state_id", [30, 50, 80])
def test_dashboard_applies_filters_to_every_dataset(
    spark, odd_folder, tmp_path, state_id
):
    filters = load_saved_filters(state_id, odd_folder)
    report = queries.dashboard_build(
        spark, odd_folder, str(tmp_path), filters
    ).collect()

    assert len(report) == 14 and report[0].total_games > 0
    for name, query in build_dataset_queries(state_id).items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), query, odd_folder)
    assert_matches_sql(
        spark.sql("FROM gold_game_stores"), "FROM served_stores", odd_folder
    )


@pytest.mark.parametrize("name", build_dataset_queries(0))
def test_single_chart_applies_filters(spark, odd_folder, name):
    filters = load_saved_filters(100, odd_folder)
    assert "%" not in vars(filters).values()
    result_df = getattr(queries, name)(spark, odd_folder, filters)
    assert sql_rows(build_dataset_queries(100)[name], odd_folder)
    assert_matches_sql(result_df, build_dataset_queries(100)[name], odd_folder)


def test_dashboard_raises_on_missing_column(spark, folder_of):
    folder = folder_of()
    ids_df = spark.range(1).toDF("game_id")
    ids_df.write.mode("overwrite").parquet(input_path(folder, "served_stores"))
    with pytest.raises(TableError, match="served_stores lacks the columns store_name"):
        queries.dashboard_build(spark, folder)


def test_medians_are_weighted_by_genre_and_platform_counts(spark, folder_of):
    tables = served(
        {"game_id": 1, "rating": 1.0, "playtime": 1},
        {"game_id": 2, "rating": 2.0, "playtime": 0},
        {"game_id": 3, "rating": 5.0, "playtime": 8, "genres": "AB", "platforms": "XY"},
        {"game_id": 4, "rating": 0.0, "playtime": 3, "genres": "ABC"},
        {"game_id": 5, "rating": 1.0, "playtime": 1, "genres": "Z", "platforms": []},
    )
    assert collect_sorted_rows(queries.kpis(spark, folder_of(**tables))) == [
        (4, 5.0, 5.5, 4, 3)
    ]


def test_top_genres_are_sorted_by_count_then_name(spark, folder_of):
    tables = served(
        {"game_id": 1, "genres": "abcdefghijZz"}, {"game_id": 2, "genres": "z"}
    )
    rows = queries.top_genres(spark, folder_of(**tables)).collect()
    assert "".join(row.genre_name for row in rows) == "zZabcdefgh"


def test_search_matches_term_literally_and_paginates(spark, folder_of):
    titles = {n: "100% RUN" if n % 2 else "100 Runs" for n in range(1, 121)}
    tables = served(
        *({"game_id": n, "name": title, "rating": 4.0} for n, title in titles.items())
    )
    result_df = queries.search_top_games(spark, folder_of(**tables), term="% run")
    expected = [(index // 20 + 1, index % 20 + 1, 2 * index + 1) for index in range(50)]
    assert collect_sorted_rows(result_df, "page_no", "row_no", "place") == expected


def test_saved_states_can_exceed_bitmask_width(spark, folder_of):
    years = range(1950, 1950 + MAX_CHOICES + 2)
    states = [
        {
            "state_id": year,
            "genre": "%",
            "platform": "%",
            "esrb": "%",
            "year_release": str(year),
        }
        for year in years
    ]
    tables = served(
        *({"game_id": -year, "released": date(year, 6, 1)} for year in years)
    )
    selected_df = queries.state_selection(
        spark, folder_of(filter_states=states, **tables)
    )
    assert collect_sorted_rows(selected_df) == [(year, -year) for year in years]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_folder):
    timeline_df = queries.games_per_year(
        spark, odd_folder, Filters(genre="Puzzle", esrb="Te%")
    )
    plan = get_physical_plan(timeline_df, "formatted")
    assert "EqualTo(genre_name,Puzzle)" in plan
    assert "StringStartsWith(esrb_name,Te)" in plan
    assert "game_id:bigint,released:date,esrb_name:string" in re.findall(
        "struct<(.*)>", plan
    )


def test_large_median_does_not_overflow(spark, folder_of):
    folder = folder_of(**served({"game_id": 1, "playtime": 2 * 10**18}))
    assert collect_sorted_rows(queries.kpis(spark, folder), "median_playtime_hrs") == [
        (2e18,)
    ]
