"""Cleaning rules that convert raw source values to catalogue values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    inline,
    isnan,
    lit,
    transform,
    trim,
    when,
)

from ludolake.functions.json_text import field_text, extract_list_values
from ludolake.schemas import STRING, Dimension

# The source's label for unrated games, and the default age rating assigned to them.
NOT_RATED = "Not Rated"
DEFAULT_AGE_RATING = "Everyone"

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces. Tabs do not count as blank."""
    return trim(text) == ""


def blank_to_null(text: Column) -> Column:
    """Replace blank text with null. Other text is returned unchanged, without trimming."""
    return when(~is_blank(text), text)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return when(~isnan(number), number)


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DAY), text.try_cast("date"))


def raw_age_rating(esrb_rating: Column) -> Column:
    """Extract the raw name from an age rating object, or null if it cannot be parsed."""
    return field_text(esrb_rating, "name")


def age_rating_or_null(name: Column) -> Column:
    """Return the age rating, or null if the game is unrated."""
    return when(~is_blank(name) & (name != NOT_RATED), name)


def age_rating_or_default(name: Column) -> Column:
    """Return the age rating, or ``DEFAULT_AGE_RATING`` if the game is unrated."""
    return coalesce(age_rating_or_null(name), lit(DEFAULT_AGE_RATING))


def extract_raw_names(dimensions: Iterable[Dimension]) -> Column:
    """Return a generator expression for ``select`` with one array of raw names per dimension.

    Catalyst pushes filters below a plain projection by inlining the projected expression,
    which would parse the same JSON several times. A generator blocks this predicate pushdown.
    """
    return inline(
        array(extract_list_values({dim.plural: dim.name_path for dim in dimensions}))
    )


def clean_names(dimension: Dimension) -> Column:
    """Map an array from :func:`extract_raw_names` to canonical names, with null for blanks."""

    def clean_name(name: Column) -> Column:
        cleaned = blank_to_null(name)
        for raw_name, canonical_name in dimension.renames:
            cleaned = when(name == raw_name, canonical_name).otherwise(cleaned)
        return cleaned

    return transform(dimension.plural, clean_name)


def name_set(names: Column | str) -> Column:
    """Return the distinct non-null names in an array."""
    return array_except(names, array(lit(None).cast(STRING)))
