"""Parse paginated API response bodies: ``{"count": n, "results": [record, ...], ...}``."""

from collections import defaultdict
from collections.abc import Callable
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    rint,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from ludolake.functions import json_text
from ludolake.functions.binding import let
from ludolake.functions.json_text import ANY_OBJECT, FIELDS, json_of, marked_names
from ludolake.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    NESTED_FIELDS,
    RECORD,
    STRING,
    build_schema,
)


def parse_page_results(
    body: Column, element_type: DataType, key: str = "results"
) -> Column:
    """Parse the ``results`` array with the given element type, returning null if it is missing."""
    return json_text.parse_json(body, build_schema(**{key: ArrayType(element_type)}))[
        key
    ]


def page_size(body: Column) -> Column:
    """Count the results: 0 if the array is missing, null if the body is not a JSON object."""
    sizes = [
        array_size(parse_page_results(body, element_type))
        for element_type in (ANY_OBJECT, STRING)
    ]
    return coalesce(*sizes, when(json_text.is_json_object(body), 0))


def parse_page_fields(body: Column) -> Column:
    """Parse each result into a map of all its marked fields, or null if it is not an object."""

    def parse_if_object(element: Column) -> Column:
        return when(element.startswith("{"), from_json(element, FIELDS))

    marked_body = json_text.marked(body)
    key = json_text.STRING_MARKER + "results"
    fallback = transform(parse_page_results(marked_body, STRING, key), parse_if_object)
    results = coalesce(parse_page_results(marked_body, FIELDS, key), fallback)
    return transform(results, json_text.without_repeats)


def page_records(body: Column, record: StructType = RECORD) -> Column:
    """Parse each result with :func:`fields_to_record`, using all bronze fields by default."""
    return transform(
        parse_page_fields(body), lambda fields: fields_to_record(fields, record)
    )


def fields_to_record(fields: Column, record: StructType = RECORD) -> Column:
    """Convert one result of :func:`parse_page_fields` to a struct, keeping nested values as JSON.

    Values that cannot be cast to their column type become null, as do all fields of a non-object
    element. Integer fields accept any notation for a whole number, such as 3.0 or 1e2.
    """
    names_by_parser = defaultdict(list)
    for field in record:
        parser = (
            json_of if field.name in NESTED_FIELDS else _PARSERS_BY_TYPE[field.dataType]
        )
        names_by_parser[parser].append(field.name)

    def parse_group(parser: Callable[[Column], Column], names: list[str]) -> Column:
        values = transform(marked_names(names), lambda key: fields[key])
        return transform(values, parser).alias(names[0])

    def build_record(groups: Column) -> Column:
        values = {
            name: groups[names[0]][index]
            for names in names_by_parser.values()
            for index, name in enumerate(names)
        }
        return struct(*[values[name].alias(name) for name in record.names])

    return let(struct(*starmap(parse_group, names_by_parser.items())), build_record)


def unknown_fields(fields: Column) -> Column:
    """Return fields not in the bronze schema as a JSON object, or null if there are none."""

    def format_entry(key: Column) -> Column:
        return concat(
            json_of(key), lit(":"), coalesce(json_of(fields[key]), lit("null"))
        )

    def build_json_object(keys: Column) -> Column:
        entries = array_join(transform(keys, format_entry), ",")
        return when(size(keys) > 0, concat(lit("{"), entries, lit("}")))

    return let(
        array_except(map_keys(fields), marked_names(RECORD.names)), build_json_object
    )


def page_field_types(body: Column) -> Column:
    """Return ``field_name`` and ``json_type`` pairs per result, or null for non-object results."""
    return transform(
        parse_page_fields(body), lambda fields: json_text.describe_fields(fields)
    )


def reported_record_count(body: Column) -> Column:
    """Return the total record count that the API reports for the crawl."""
    return let(json_text.field_text(body, "count"), _parse_long)


def _parse_double(value: Column) -> Column:
    # The JSON parser wraps NaN and Infinity in quotes.
    return btrim(value, lit('"')).try_cast(DOUBLE)


def _parse_long(value: Column) -> Column:
    number = _parse_double(value)
    return coalesce(
        value.try_cast(LONG), when(number == rint(number), number.try_cast(LONG))
    )


_PARSERS_BY_TYPE = {
    STRING: json_text.plain_text,
    LONG: _parse_long,
    DOUBLE: _parse_double,
    BOOLEAN: lambda value: value.try_cast(BOOLEAN),
}
