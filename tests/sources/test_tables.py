from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ludolake.operators.frames import run_in_parallel
from ludolake.schemas import LONG, build_schema
from ludolake.sources import scratch
from ludolake.sources.tables import TableError, get_common_input_version
from tests.compare import collect_sorted_rows
from tests.faults import stopped_while_writing


def test_unknown_layer_is_rejected(lake):
    with pytest.raises(ValueError, match="unknown layer 'platinum'"):
        lake.table("platinum", "games")


def test_write_overwrites_table_and_reports_size(spark, lake):
    table = lake.table("silver", "numbers")
    table.write(spark.range(100))
    write_stats = table.write(spark.range(2))

    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert write_stats.rows == 2
    assert write_stats.size_bytes == sum(
        f.stat().st_size for f in Path(table.path).glob("*.parquet")
    )


def test_missing_column_raises_instead_of_returning_nulls(spark, lake):
    table = lake.table("silver", "numbers")
    table.write(spark.range(1))
    with pytest.raises(TableError, match="lacks the columns other"):
        table.read(build_schema(id=LONG, other=LONG))


def test_read_rejects_partially_written_table(spark, lake):
    table = lake.table("silver", "numbers")
    table.write(spark.range(1), "first")
    with stopped_while_writing("numbers"):
        table.write(spark.range(2), "second")

    assert get_common_input_version([table]) is None
    with pytest.raises(TableError, match="half written"):
        table.read()


def test_gold_table_survives_interrupted_write_and_supports_self_overwrite(spark, lake):
    table = lake.table("gold", "numbers")
    table.write(spark.range(1))
    for step in (1, 2):
        with stopped_while_writing("numbers"):
            table.write(spark.range(50))
        table.write(table.read().withColumn("id", col("id") + 1))
        assert collect_sorted_rows(table.read()) == [(step,)]


def test_temporary_tables_context_removes_only_its_own_tables(spark):
    def materialize_range(row_count: int) -> Path:
        first_file = scratch.materialize(spark.range(row_count)).inputFiles()[0]
        return Path(first_file.removeprefix("file://")).parent

    existing_folder = materialize_range(1)
    with scratch.temporary_tables():
        scoped_folders = [
            materialize_range(2),
            *run_in_parallel(spark, materialize_range, [3, 4]),
        ]
        assert all(folder.exists() for folder in scoped_folders)

    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    assert {folder.parent for folder in [existing_folder, *scoped_folders]} == {
        shared_folder
    }
    assert existing_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_replace_supports_self_overwrite_and_recovers_from_interrupted_swap(
    spark, lake
):
    table = lake.table("silver", "numbers")
    table.replace(spark.range(1))
    for _ in range(2):
        table.replace(table.read().selectExpr("id + 1 AS id"))

    Path(table.path).rename(Path(table.path).with_name("_numbers.leaving"))
    table.recover()
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [(2,)]
