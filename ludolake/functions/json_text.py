"""Parse string columns that may contain malformed JSON.

For a string target type, Spark's parser returns a string's content but any other value's JSON, so
the string ``"[1]"`` and the array ``[1]`` are indistinguishable. Where that matters, the JSON is
first *marked* by inserting a space after every quote. The space is ignored between values and
becomes a prefix on every string.
"""

import secrets
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from ludolake.schemas import STRING, build_schema

STRING_MARKER = " "

# An empty schema validates an object but skips its content, which is the fastest way to parse it.
ANY_OBJECT = build_schema()

# Schema for a marked object that preserves all keys in order, including duplicates.
FIELDS = MapType(STRING, STRING)

_FIRST_SEAL = secrets.token_hex(8)
_LAST_SEAL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_damage",
}
_TYPE_BY_START = {
    STRING_MARKER: "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def parse_json(text: Column, schema: DataType) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON value matching ``schema``.

    ``from_json`` stops after the first value, so the text is wrapped in a map between two random
    sentinel keys that the input cannot forge. Trailing content changes the parsed keys.
    """

    def is_valid(result: Column) -> Column:
        is_single_value = map_keys(result["sealed"]) == lit([_FIRST_SEAL, _LAST_SEAL])
        return result["_damage"].isNull() & is_single_value

    prefix = f'{{"sealed":{{"{_FIRST_SEAL}":'
    suffix = f',"{_LAST_SEAL}":null}}}}'
    wrapper_schema = build_schema(sealed=MapType(STRING, schema), _damage=STRING)
    parsed = from_json(
        concat(lit(prefix), text, lit(suffix)), wrapper_schema, _STRICT_JSON_OPTIONS
    )
    # Unlike transform, filter returns the parsed value without copying it.
    return get(F.filter(array(parsed), is_valid), 0)["sealed"][_FIRST_SEAL]


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a single complete JSON object."""
    return parse_json(text, ANY_OBJECT).isNotNull()


def field_text(text: Column, name: str) -> Column:
    """Extract a field from a JSON object as a string, using the last value of a duplicate key."""
    return parse_json(text, _schema_for_path([name]))[name]


def extract_list_values(paths: Mapping[str, Sequence[str]]) -> Column:
    """Return a struct with one array per JSON column, holding each element's text at the given path.

    A missing value yields a null entry, and a single object is treated as a one-element array.
    Other input, such as blank or truncated text, yields a null array. Columns are parsed separately.
    """
    return struct(
        *[
            _extract_values_at_path(col(name), path).alias(name)
            for name, path in paths.items()
        ]
    )


def marked(text: Column) -> Column:
    """Prefix every JSON string with the marker, after normalizing Unicode-escaped quotes."""
    quotes_replaced = regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\u0022", r'$1\\"')
    normalized = when(text.contains("u0022"), quotes_replaced).otherwise(text)
    return replace(normalized, lit('"'), lit('"' + STRING_MARKER))


def json_type(value: Column) -> Column:
    """Return the type of a marked JSON value: null, boolean, number, string, array or object."""
    type_expr = when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_START.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def plain_text(value: Column) -> Column:
    """Strip markers from a key or value, returning a string's content or any other type's JSON."""
    unmarked = replace(value, lit('"' + STRING_MARKER), lit('"'))
    return when(value.startswith(STRING_MARKER), substr(unmarked, lit(2))).otherwise(
        unmarked
    )


def json_of(value: Column) -> Column:
    """Serialize a marked key or value as plain JSON, preserving nulls."""
    quoted = btrim(to_json(array(plain_text(value))), lit("[]"))
    return when(value.startswith(STRING_MARKER), quoted).otherwise(plain_text(value))


def marked_names(names: Sequence[str]) -> Column:
    """Convert field names to an array of their marked JSON keys."""
    return split(lit(",".join(STRING_MARKER + name for name in names)), ",")


def without_repeats(fields: Column) -> Column:
    """Deduplicate the keys of a :data:`FIELDS` map, keeping the last value for each key."""
    keys = array_distinct(map_keys(fields))

    def get_last_value(key: Column) -> Column:
        last_index = size(fields) - array_position(reverse(map_keys(fields)), key)
        return get(map_values(fields), last_index.cast("int"))

    deduplicated = map_from_arrays(keys, transform(keys, get_last_value))
    return when(size(keys) < size(fields), deduplicated).otherwise(fields)


def describe_fields(fields: Column, with_values: bool = False) -> Column:
    """Return the ``field_name`` and ``json_type`` of each entry from :func:`without_repeats`.

    If ``with_values`` is set, also include ``field_value`` as JSON text.
    """

    def describe_field(key: Column, value: Column) -> Column:
        columns = [
            plain_text(key).alias("field_name"),
            json_type(value).alias("json_type"),
        ]
        if with_values:
            columns.append(coalesce(json_of(value), lit("null")).alias("field_value"))
        return struct(*columns)

    return zip_with(map_keys(fields), map_values(fields), describe_field)


def _schema_for_path(path: Sequence[str]) -> DataType:
    return build_schema(**{path[0]: _schema_for_path(path[1:])}) if path else STRING


def _extract_values_at_path(text: Column, path: Sequence[str]) -> Column:
    """Extract values at ``path`` in one pass, falling back to per-element parsing on failure."""
    schema = _schema_for_path(path)

    def unmark_if_object(element: Column) -> Column:
        return when(element.startswith("{"), plain_text(element))

    objects = coalesce(
        transform(parse_json(marked(text), ArrayType(STRING)), unmark_if_object),
        when(is_json_object(text), array(text)),
    )
    fallback = transform(objects, lambda element: from_json(element, schema))
    return reduce(
        getitem, path, coalesce(parse_json(text, ArrayType(schema)), fallback)
    )
