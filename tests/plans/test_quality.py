"""Tests for the data quality checks. The malformed lists are synthetic test data."""

import pytest

from ludolake.plans.quality import columns, queries, records
from ludolake.schemas import BRONZE
from tests.builders import bronze, landed
from tests.compare import collect_sorted_rows, run_sql


def test_quarantine_stores_invalid_records_unchanged(spark, folder_of, lake):
    rows = bronze(
        landed(1),
        landed(1, name=" ", genres='[{"name": "Pu', tags=["Cosy"]),
        landed(2, platforms=None, stores=[]),
    )
    folder = folder_of(bronze_games=rows * 2)
    reasons_df = queries.quarantine_unusable_records(spark, folder, lake.root)

    assert collect_sorted_rows(reasons_df) == [
        (2, 1, "malformed", "ok", "ok", False),
        (3, 2, "ok", "missing", "empty", True),
    ]
    quarantined_rows = collect_sorted_rows(
        lake.table("bronze", records.QUARANTINE_TABLE).read(), *BRONZE.names
    )
    assert quarantined_rows == [
        tuple(row.get(name) for name in BRONZE.names) for row in rows[1:]
    ]


def test_pruning_keeps_all_rows_and_drops_null_and_unused_columns(
    spark, folder_of, lake
):
    rows = bronze({"id": 1, "name": "", "rating": float("nan"), "tags": "[]"}) * 2
    report_df = queries.prune_bronze_columns(
        spark, folder_of(bronze_games=rows), lake.root
    )

    assert {("rating", 0, "all_null"), ("tags", 2, "unused")} < set(
        collect_sorted_rows(report_df)
    )
    pruned_df = lake.table("bronze", columns.PRUNED_BRONZE_TABLE).read()
    assert (pruned_df.columns, collect_sorted_rows(pruned_df)) == (
        ["id", "name", "record_no"],
        [(1, "", 1)] * 2,
    )


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder", "sample_folder"])
def test_column_profile_is_exact_except_for_distinct_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    values_by_column = run_sql("FROM bronze_games", folder).to_pydict()
    profile = queries.approx_column_profile(spark, folder).collect()

    assert [row.column_name for row in profile] == list(values_by_column)
    for column_name, null_count, blank_count, max_length, distinct_count in profile:
        values = [
            value
            for value in values_by_column[column_name]
            if value is not None and value == value
        ]
        strings = [value for value in values if isinstance(value, str)]
        assert null_count == len(values_by_column[column_name]) - len(values)
        assert blank_count == sum(not text.strip(" ") for text in strings)
        assert max_length == max(map(len, strings), default=None)
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05, abs=2)
