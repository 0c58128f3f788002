"""Column expressions that count words, symbols and repetition in a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ludolake.functions.binding import let

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
PHRASE_WORDS = 3


def compute_text_statistics(text: Column) -> Column:
    """Return a struct with the :data:`STATISTICS` of a non-null text.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts the words inside any trigram that occurs more than once.
    """

    def build_statistics(parts: Column) -> Column:
        values = {
            "n_words": size(parts.words),
            "word_chars": length(array_join(parts.words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": let(parts.words, _count_repeated_words),
        }
        return struct(*[values[name].cast("long").alias(name) for name in STATISTICS])

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)) != "")
    return let(struct(words.alias("words"), lines.alias("lines")), build_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by hash first, so only the few candidate duplicates are sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(PHRASE_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    packed_keys = transform(
        sequence(lit(0), size(words) - PHRASE_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicates_by_key(
        packed_keys, lambda packed_key: shiftright(packed_key, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, resolve_ngram), lambda ngram: ngram.phrase
    )
    word_positions = transform(
        duplicates.start, lambda start: sequence(start, start + PHRASE_WORDS - 1)
    )
    count = size(array_distinct(flatten(word_positions)))
    return when(size(words) > PHRASE_WORDS, count).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_duplicate)

    return let(sort_array(items), keep_duplicates)
