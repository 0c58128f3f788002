"""Builders for test rows and input folders. All data is synthetic."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake.schemas import DIMENSIONS, FAMILY, TAG, Dimension
from ludolake.sources.inputs import INPUT_SCHEMAS, input_path

MONDAY = datetime(2026, 1, 5, tzinfo=UTC)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after the first Monday of 2026."""
    return MONDAY + timedelta(days=offset)


def element(dimension: Dimension, name: object) -> dict:
    """Build a list element in the source API's nested format."""
    for key in reversed(dimension.name_path):
        name = {key: name}
    return name


def api_record(game_id: int | None, **fields) -> dict:
    """Build a valid record as it appears in an API page. Pass list fields as lists of names."""
    record = {
        "id": game_id,
        "slug": f"game-{game_id}",
        "name": f"Game {game_id}",
        "released": "2020-05-17",
        "tba": False,
        "rating": 4.0,
        "playtime": 10,
        "genres": ["Puzzle"],
        "platforms": ["PC"],
        "stores": ["Corner Shop"],
        "esrb_rating": {"name": "Teen"},
    } | fields
    for dimension in (*DIMENSIONS, TAG, FAMILY):
        names = record.get(dimension.plural)
        if isinstance(names, list):
            record[dimension.plural] = [element(dimension, name) for name in names]
    return record


def landed(game_id: int, **fields) -> dict:
    """Build an :func:`api_record` with nested values serialized to JSON. Strings are unchanged."""
    return {
        name: json.dumps(value) if isinstance(value, list | dict) else value
        for name, value in api_record(game_id, **fields).items()
    }


def bronze(*records: dict) -> list[dict]:
    """Assign each landed record a sequential ``record_no`` in the order given."""
    return [
        record | {"record_no": number} for number, record in enumerate(records, start=1)
    ]


def update(update_no: int, game_id: int, on_day: float | None, **fields) -> dict:
    """Build an update row: a record that was refetched after an edit."""
    times = {
        "updated": None if on_day is None else day(on_day),
        "received_at": day(on_day or 0),
    }
    return {"update_no": update_no} | times | landed(game_id, **fields)


def api_response(crawl_id: int, page: int, results: object, **fields) -> dict:
    """Build a request log row for a successful first attempt, with ``fields`` as overrides."""
    return {
        "crawl_id": crawl_id,
        "page": page,
        "attempt": 1,
        "fetched_at": day(crawl_id)
        + timedelta(minutes=page, seconds=3 * fields.get("attempt", 1)),
        "status": 200,
        "body": json.dumps({"count": 9, "results": results}),
    } | fields


def served(*games: dict) -> dict[str, list[dict]]:
    """Build the four serving tables from game rows that include lists of dimension names."""
    tables = {"served_games": [{"esrb_name": "Teen"} | game for game in games]}
    for dimension in DIMENSIONS:
        pairs = {
            (g["game_id"], name)
            for g in games
            for name in g.get(dimension.plural, ["Any"])
        }
        tables[f"served_{dimension.plural}"] = [
            {"game_id": game_id, dimension.name_column: name}
            for game_id, name in sorted(pairs)
        ]
    return tables


def append_input_file(
    folder: str | Path, table_name: str, rows: Sequence[dict]
) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(input_path(str(folder), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(INPUT_SCHEMAS[table_name])
    )
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(table, file_path, row_group_size=4_000)


def write_input_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for name, rows in (dict.fromkeys(INPUT_SCHEMAS, ()) | tables).items():
        append_input_file(folder, name, rows)
    return str(folder)
