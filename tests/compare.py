"""Reading results, and comparing them with DuckDB's."""

import io
import json
from collections import defaultdict
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ludolake.plans.shared_sql import bronze_pairs
from ludolake.schemas import LIST_COLUMNS
from ludolake.sources.inputs import INPUT_SCHEMAS, input_path

JSON_COLUMNS = (*LIST_COLUMNS, "esrb_rating", "field_value")


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The given columns, or all, as sorted tuples with nulls first."""
    return _sort_rows([tuple(row) for row in frame.select(*columns or "*").collect()])


def get_physical_plan(frame: DataFrame, mode: str = "simple") -> str:
    """The physical plan as text; the final one if the frame was collected."""
    with redirect_stdout(io.StringIO()) as printed:
        frame.explain(mode)
    return printed.getvalue()


def run_sql(statement: str, folder: str) -> pa.Table:
    """The result of a statement over the input tables of a folder."""
    with duckdb.connect() as database:
        for name in INPUT_SCHEMAS:
            path = Path(input_path(folder, name))
            files = path / "*.parquet" if path.is_dir() else path
            database.read_parquet(str(files)).create_view(name)
        return pa.table(database.sql(statement))


def sql_rows(statement: str, folder: str) -> list[tuple]:
    return _to_comparable_rows(run_sql(statement, folder))


def name_sets(folder: str, column: str) -> dict[int, set[str]]:
    """Each game's distinct names in a list column of bronze."""
    names = defaultdict(set)
    for game, name in sql_rows(f"FROM {bronze_pairs(column, 'name')}", folder):
        names[game].add(name)
    return dict(names)


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """Same columns and same rows in any order. Doubles may differ by the order of summation."""
    actual = result.toArrow()
    expected = run_sql(statement, folder)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, wanted in zip(
        _to_comparable_rows(actual), _to_comparable_rows(expected), strict=True
    ):
        assert row == wanted or row == tuple(map(_approx_if_float, wanted))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _to_comparable_rows(table: pa.Table) -> list[tuple]:
    def values(name: str, column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if name in JSON_COLUMNS:
            return [
                text and json.dumps(json.loads(text)) for text in column.to_pylist()
            ]
        return column.to_pylist()

    return _sort_rows(
        list(zip(*map(values, table.column_names, table.columns), strict=True))
    )


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
