"""Test that streaming results are independent of arrival order, batching and interruptions."""

from pathlib import Path

import pytest

from ludolake.schemas import LONG, RESPONSES, STRING, UPDATES, build_schema
from ludolake.streaming import queries, sql
from ludolake.streaming.feed import Pace
from ludolake.streaming.tables import AppendTable, UpsertTable
from tests.builders import append_input_file, update
from tests.compare import collect_sorted_rows

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


def test_late_updates_create_modify_and_retract_alerts(spark, folder_of, lake):
    def make_update(game_id: int, day: int, rating: float) -> dict:
        return update(10 * game_id + day, game_id, day, rating=rating)

    def collect_alerts() -> list[tuple]:
        alerts_df = queries.stream_rating_alerts(spark, folder, lake.root)
        return collect_sorted_rows(alerts_df, "update_no", "previous_rating", "rating")

    on_time_updates = [make_update(game_id, 1, 4.0) for game_id in (1, 2, 3)]
    on_time_updates += [
        make_update(1, 3, 4.0),
        make_update(2, 3, 3.5),
        make_update(3, 3, 3.5),
    ]
    folder = folder_of(bronze_updates=on_time_updates)
    assert collect_alerts() == [(23, 4.0, 3.5), (33, 4.0, 3.5)]

    append_input_file(
        folder,
        "bronze_updates",
        [make_update(1, 2, 4.5), make_update(2, 2, 5.0), make_update(3, 2, 3.75)],
    )
    assert collect_alerts() == [(13, 4.5, 4.0), (23, 5.0, 3.5)]


def test_compaction_preserves_rows_and_allows_replaying_last_batch(spark, lake):
    schema = build_schema(key=LONG, note=STRING)
    table = UpsertTable(
        lake, "gold", "notes", schema, ["key"], batches_per_compaction=2
    )

    def upsert(batch_id: int, note: str, *keys: int) -> None:
        table.upsert(
            spark.createDataFrame([(key, note) for key in keys], schema), batch_id
        )

    upsert(0, "first", 1, 2, 3)
    upsert(1, "second", 2, 3)
    upsert(2, "abandoned", 1, 9)
    upsert(2, "third", 3)

    assert collect_sorted_rows(table.read(before=2)) == [
        (1, "first"),
        (2, "second"),
        (3, "second"),
    ]
    assert collect_sorted_rows(table.read()) == [
        (1, "first"),
        (2, "second"),
        (3, "third"),
    ]
    assert not any("batch=0" in file for file in table.read().inputFiles())


def test_key_lookup_prunes_buckets_after_compaction(spark, lake):
    schema = build_schema(key=LONG)
    table = AppendTable(lake, "silver", "history", schema, ["key"])
    for batch_id in range(34):
        table.append(spark.range(100, numPartitions=1).toDF("key"), batch_id)

    folders = {folder.name for folder in Path(lake.path("silver", "history")).iterdir()}
    assert folders == {"merged=0-31", "batch=32", "batch=33"}
    matched_df = table.read(keys_of=spark.range(7, 8).toDF("key"))
    assert collect_sorted_rows(matched_df) == [(7, batch_id) for batch_id in range(34)]
    assert (
        len({Path(file).parent for file in matched_df.inputFiles() if "merged" in file})
        == 1
    )


def test_compaction_retains_old_merged_folders_and_folders_from_previous_runs(
    spark, lake
):
    def append_batches(batch_sizes: dict[int, int]) -> AppendTable:
        table = AppendTable(
            lake, "silver", "history", build_schema(key=LONG), ["key"], 2
        )
        for batch_id, row_count in batch_sizes.items():
            table.append(spark.range(row_count).toDF("key"), batch_id)
        return table

    append_batches({0: 100_000})
    table = append_batches(dict.fromkeys(range(1, 5), 1))

    folders = {folder.name for folder in Path(lake.path("silver", "history")).iterdir()}
    assert folders == {"batch=0", "merged=0-1", "merged=2-3", "batch=4"}
    assert table.read().count() == 100_004
