"""Detection of inconsistently spelled names, which split one category into several in charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, regexp_replace, when

from ludolake.functions.text import ascii_lower
from ludolake.operators.pairs import MEMBER_KEY
from ludolake.operators.picks import first_per_key
from ludolake.operators.records import explode_all_members, parse_lists
from ludolake.schemas import DIMENSIONS
from ludolake.sources.scratch import materialize

_SEPARATORS = r"[ \t\n\r_-]+"


def find_name_variants(bronze: DataFrame) -> DataFrame:
    """Map each variant genre, platform and store name to its most common spelling, ``usual_name``.

    Names match if they differ only in ASCII case and separators. A variant of a name that
    cleaning replaces, such as 'pc', counts as a spelling of the replacement. The returned rows
    are candidates for a dimension's ``renames``.
    """
    game_members = explode_all_members(parse_lists(bronze), "id")
    counts = game_members.groupBy(*MEMBER_KEY).agg(
        count_distinct("id").alias("game_count")
    )
    spellings = materialize(counts.withColumn("meaning", _spelling_match_key()))
    match_keys = ["dimension", "meaning"]
    most_common = first_per_key(
        spellings, match_keys, [-col("game_count"), "member_name"]
    )
    canonical = most_common.withColumnsRenamed(
        {"member_name": "usual_name", "game_count": "usual_count"}
    )
    return (
        spellings.join(canonical, match_keys)
        .filter(col("member_name") != col("usual_name"))
        .select(*MEMBER_KEY, "game_count", "usual_name", "usual_count")
    )


def _spelling_match_key() -> Column:
    """Return the normalised key shared by all spellings of a ``member_name``."""
    match_key = normalised = _normalise_name(col("member_name"))
    for dimension in DIMENSIONS:
        for source_name, canonical_name in dimension.renames:
            needs_rename = (col("dimension") == dimension.name) & (
                normalised == _normalise_name(lit(source_name))
            )
            match_key = when(
                needs_rename, _normalise_name(lit(canonical_name))
            ).otherwise(match_key)
    return match_key


def _normalise_name(name: Column) -> Column:
    return regexp_replace(ascii_lower(name), _SEPARATORS, "")
