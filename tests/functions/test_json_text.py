"""Test the JSON readers against Python's parser. The malformed inputs are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import col, transform

from ludolake.functions.json_text import field_text, extract_list_values
from ludolake.functions.pages import (
    page_field_types,
    parse_page_fields,
    page_records,
    page_size,
    unknown_fields,
)
from ludolake.schemas import PLATFORM
from tests.odd_catalogue import make_malformed_lists

PATH = PLATFORM.name_path
VALID_JSON = json.dumps(
    [
        {"platform": {"id": 3, "name": "PC"}},
        None,
        {"platform": {"name": "Bé", "x": [1, {"y": 2}]}},
    ]
)
MALFORMED_JSON = [
    *make_malformed_lists(PLATFORM),
    *(VALID_JSON[:end] for end in range(len(VALID_JSON) + 1)),
    *(VALID_JSON[:i] + VALID_JSON[i + 1 :] for i in range(len(VALID_JSON))),
    *(
        VALID_JSON[:i] + char + VALID_JSON[i:]
        for i in range(len(VALID_JSON) + 1)
        for char in ',:[]{}"x'
    ),
    '[{"platform": "PC"}, {"platform": [1]}, "", {"platform": {"name": "Dock"}}]',
]


def parse_names(text: str | None) -> list | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, list | dict):
        return None
    names = value if isinstance(value, list) else [value]
    for key in PATH:
        names = [item.get(key) if isinstance(item, dict) else None for item in names]
    return names


def test_list_is_parsed_only_if_valid_json(spark):
    df = spark.createDataFrame([(text,) for text in MALFORMED_JSON], "a string")
    for text, parsed in df.select("a", extract_list_values({"a": PATH})).collect():
        assert parsed.a == parse_names(text), text


def test_malformed_list_does_not_affect_other_columns(spark):
    pairs = [
        pair
        for text in MALFORMED_JSON
        for pair in ((text, VALID_JSON), (VALID_JSON, text))
    ]
    pairs.append((VALID_JSON, '[],"a":[{"platform": {"name": "Injected"}}]'))
    pairs.append(('[{"platform": {"name": "PC"}', "[]}]"))
    df = spark.createDataFrame(pairs, "a string, b string")
    for a, b, parsed in df.select(
        "*", extract_list_values({"a": PATH, "b": PATH})
    ).collect():
        assert (parsed.a, parsed.b) == (parse_names(a), parse_names(b)), (a, b)


@pytest.fixture
def read_bodies(spark):
    def read(reader, bodies):
        df = spark.createDataFrame([(body,) for body in bodies], "body string")
        return [value for (value,) in df.select(reader(col("body"))).collect()]

    return read


def test_page_size_distinguishes_empty_from_malformed_pages(read_bodies):
    sizes = {
        '{"results": [{"id": 1}, {}]}': 2,
        '{"results": [1, null, "x"]}': 3,
        '{"results": []}': 0,
        '{"results": {"id": 1}}': 0,
        '{"detail": "Not found"}': 0,
        '[{"results": [{}]}]': None,
        '{"results": [{"id": 1}], "cou': None,
        '{"results": [{"id": 1}]},"x":1': None,
        "<html></html>": None,
        None: None,
    }
    assert read_bodies(page_size, sizes) == list(sizes.values())


def test_type_mismatch_nulls_only_the_affected_field(read_bodies):
    results = [{"id": 1, "rating": "high", "name": "A"}, 5, {"id": 2, "rating": 3}]
    (records,) = read_bodies(page_records, [json.dumps({"results": results})])
    assert [(record.id, record.rating, record.name) for record in records] == [
        (1, None, "A"),
        (None, None, None),
        (2, 3.0, None),
    ]


def test_nested_values_round_trip(read_bodies):
    genres = [{"name": 'Rê "x" \\ \U0001f3ae', "unknown": {"deep": [None, 1.5]}}, None]
    (records,) = read_bodies(
        page_records, [json.dumps({"results": [{"genres": genres}]})]
    )
    assert json.loads(records[0].genres) == genres


def test_detects_every_json_type(read_bodies):
    record = {
        "array": [],
        "boolean": True,
        "null": None,
        "number": 1.5,
        "object": {},
        "string": "",
    }
    (field_types,) = read_bodies(
        page_field_types, [json.dumps({"results": [record, 3]})]
    )
    assert [tuple(field) for field in field_types[0]] == [
        (name, name) for name in record
    ]
    assert field_types[1] is None


def test_field_text_requires_exactly_one_object(read_bodies):
    names = {
        '{"name": "Teen"},{"name": "X"}': None,
        '{"name": "Teen"}}}': None,
        '[{"name": "Teen"}]': None,
        '{"id": 1, "id": 1, "name": "Mature"}': "Mature",
        '{"name": "First", "name": "Last"}': "Last",
    }
    assert read_bodies(lambda text: field_text(text, "name"), names) == list(
        names.values()
    )


def test_counts_accept_whole_numbers_in_any_notation(read_bodies):
    counts = {
        "3.0": 3,
        "1e2": 100,
        "-0.0": 0,
        str(2**63 - 1): 2**63 - 1,
        "3.5": None,
        "1e30": None,
    }
    bodies = [f'{{"results": [{{"added": {text}}}]}}' for text in counts]
    assert [page[0].added for page in read_bodies(page_records, bodies)] == list(
        counts.values()
    )


def test_duplicate_keys_do_not_drop_records(read_bodies):
    body = '{"results": [{"id": 1}, {"id": "x", "id": 2, "a": {"b": 1, "b": 2}}, {"id": 3}]}'
    id_field = ("id", "number")
    (field_types,) = read_bodies(page_field_types, [body])
    assert field_types == [[id_field], [id_field, ("a", "object")], [id_field]]
    assert [record.id for record in read_bodies(page_records, [body])[0]] == [1, 2, 3]


@pytest.mark.parametrize("stray", [[], ['{"id": 9}']])
def test_strings_containing_json_remain_strings(read_bodies, stray):
    strings = [
        "",
        " ",
        "[1]",
        '{"a": " b"}',
        "true",
        "3",
        '" " ',
        "\\",
        '\\"',
        "\\" + "u0022 ",
    ]
    records = [
        {"name": s, "genres": s, s: s, "Name": [s, {s: None}], "x": None}
        for s in strings
    ]
    body = json.dumps({"results": records + stray})
    unicode_escaped_body = re.sub(r"\\.", lambda m: m[0].replace('"', "u0022"), body)

    def get_extras(body):
        return transform(parse_page_fields(body), unknown_fields)

    for text in (body, unicode_escaped_body):
        (declared,), (extras,) = read_bodies(page_records, [text]), read_bodies(
            get_extras, [text]
        )
        parsed = [
            {
                "name": record.name,
                "genres": json.loads(record.genres),
                **json.loads(extra_json),
            }
            for record, extra_json in zip(
                declared, extras[: len(records)], strict=False
            )
        ]
        assert parsed == records
        assert [record.id for record in declared] == [None] * len(records + stray)
