"""String matching helpers."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, translate

LIKE_WILDCARD = "%"


def matches(text: Column, pattern: str) -> Column:
    """Match the whole text against a LIKE pattern: ``%`` is any sequence, ``_`` is one character.

    There is no escape character, so backslashes and quotes match literally. Null never matches.
    """
    if pattern == LIKE_WILDCARD:
        return text.isNotNull()
    return text.like(pattern.replace("\\", "\\\\"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return lit(list(values)).cast("array<string>")
