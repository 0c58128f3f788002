"""Parse game titles to identify the series they belong to."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    lit,
    lower,
    nullif,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    trim,
    when,
)

from ludolake.functions.binding import let

# Keywords and numerals that identify a title as a remake, edition or sequel.
_REMAKE = "remade|remake|remaster|remastered|reloaded|redux|hd"
_EDITION = "edition|complete|definitive|deluxe|ultimate|goty|collection"
_NUMERAL = "[0-9]+|(?=[ivx])x{0,3}(?:ix|iv|v?i{0,3})"

_VERSION_MARKER = f"^(?:{_NUMERAL}|{_REMAKE}|{_EDITION})$"
_ARTICLE = "^(?:the|a|an) "
_SUBTITLE = r"(?s)(?<=\S)\s*(?::|\(|\[|\s[-–—]\s).*"
_NON_WORD_CHARS = r"[^\p{L}\p{M}\p{N}]+"


def normalize_title(title: Column) -> Column:
    """Lowercase the title and collapse punctuation and symbols into single spaces."""
    return trim(regexp_replace(lower(title), _NON_WORD_CHARS, " "))


def title_stem(title: Column) -> Column:
    """Strip the subtitle, leading article, and trailing numerals and edition words from a title.

    "The Iron Tide III: Aftermath" and "IRON TIDE (Remade)" both yield "iron tide". The stem is null
    if the title has no words.
    """
    main_title = regexp_replace(
        normalize_title(regexp_replace(title, _SUBTITLE, "")), _ARTICLE, ""
    )

    def strip_trailing_markers(words: Column) -> Column:
        is_marker = transform(words, lambda word: word.rlike(_VERSION_MARKER))
        num_trailing = array_position(reverse(is_marker), False).cast("int") - 1
        stem_length = when(num_trailing >= 0, size(words) - num_trailing).otherwise(1)
        return array_join(F.slice(words, 1, stem_length), " ")

    return nullif(let(split(main_title, " "), strip_trailing_markers), lit(""))


def entry_kind(title: Column) -> Column:
    """Classify a title as 'remake', 'edition', 'sequel' or plain 'title', ignoring its first word."""
    normalized = normalize_title(title)
    kind = lit("title")
    for label, markers in (
        ("sequel", _NUMERAL),
        ("edition", _EDITION),
        ("remake", _REMAKE),
    ):
        kind = when(normalized.rlike(f" (?:{markers})(?: |$)"), label).otherwise(kind)
    return kind
