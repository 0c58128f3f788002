"""Parsing and cleaning of raw records, from both the initial load and later updates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr

from ludolake.functions import cleaning
from ludolake.operators.frames import explode_labelled_rows
from ludolake.operators.ordering import with_range_buckets
from ludolake.operators.picks import first_per_key, last_per_key
from ludolake.schemas import DIMENSIONS, DOUBLE, LIST_COLUMNS, STRING, Dimension

# Sort order of a game's edits; an edit without a timestamp is treated as the oldest.
EDIT_ORDER = ("updated", "update_no")


def ingestion_order_columns(bronze: DataFrame) -> list[str]:
    """Return the columns that define the ingestion order of bronze records."""
    return (
        ["record_no"] if "record_no" in bronze.columns else ["crawl_id", "page", "slot"]
    )


def get_first_records(bronze: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``id`` and the raw ``fields`` of each game's first record, usable or not."""
    order = ingestion_order_columns(bronze)
    return first_per_key(bronze.select("id", *fields, *order), ["id"], order).drop(
        *order
    )


def parse_lists(
    records: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Parse JSON lists into arrays of cleaned names; a malformed list becomes null."""
    return _clean_lists(parse_raw_lists(records, dimensions), dimensions)


def parse_raw_lists(
    records: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Like :func:`parse_lists`, but without cleaning the names."""
    list_columns = {dimension.plural for dimension in dimensions}
    other_columns = [name for name in records.columns if name not in list_columns]
    return records.select(*other_columns, cleaning.extract_raw_names(dimensions))


def with_usable_flag(records: DataFrame) -> DataFrame:
    """Parse the three lists and add ``usable``, which is true if all of them are non-empty."""
    all_non_empty = " AND ".join(f"array_size({name}) > 0" for name in LIST_COLUMNS)
    flagged = parse_raw_lists(records).withColumn(
        "usable", expr(f"({all_non_empty}) IS TRUE")
    )
    return _clean_lists(flagged, DIMENSIONS)


def clean_values(records: DataFrame) -> DataFrame:
    """Clean all scalar fields present in the records, in one projection.

    ``id`` becomes ``game_id``, ``released`` is parsed as a date and ``esrb_rating`` is normalized
    to ``esrb_name``. In all other columns, blank strings and NaN become null.
    """

    def clean_column(name: str) -> Column:
        value = col(name)
        if name == "id":
            return value.alias("game_id")
        if name == "released":
            return cleaning.parse_date(value).alias(name)
        if name == "esrb_rating":
            return cleaning.age_rating_or_default(value).alias("esrb_name")
        if records.schema[name].dataType == STRING:
            return cleaning.blank_to_null(value).alias(name)
        if records.schema[name].dataType == DOUBLE:
            return cleaning.nan_to_null(value).alias(name)
        return value

    if "esrb_rating" in records.columns:
        records = records.withColumn(
            "esrb_rating", cleaning.raw_age_rating(col("esrb_rating"))
        )
    return records.select(*[clean_column(name) for name in records.columns])


def get_usable_records(records: DataFrame) -> DataFrame:
    """Return the records eligible for the catalogue, cleaned and with their lists parsed."""
    flagged = with_usable_flag(records.filter(col("id").isNotNull()))
    return clean_values(flagged.filter("usable").drop("usable"))


def get_latest_edits(usable_updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``game_id``, ``columns`` and the ``EDIT_ORDER`` columns of each game's latest edit."""
    output_columns = dict.fromkeys(["game_id", *columns, *EDIT_ORDER])
    return last_per_key(usable_updates.select(*output_columns), ["game_id"], EDIT_ORDER)


def get_timestamped_edits(updates: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the cleaned ``fields`` of all updates that have a timestamp, usable or not."""
    timestamped = updates.filter(col("updated").isNotNull())
    return clean_values(timestamped.select("id", *EDIT_ORDER, *fields))


def deduplicate_and_bucket_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits and range-bucket them by game and time to spread hot keys across tasks."""
    return with_range_buckets(edits, ["game_id", *EDIT_ORDER]).distinct()


def explode_members(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Explode one parsed list of each record into a row per distinct name, with ``game_id``."""
    name = explode(cleaning.name_set(dimension.plural)).alias(dimension.name_column)
    return records.select("game_id", name)


def explode_all_members(
    records: DataFrame, *columns: str, dimensions: Iterable[Dimension] = DIMENSIONS
) -> DataFrame:
    """Explode each record into a row of ``columns`` per ``dimension`` and ``member_name``."""
    name_lists = {
        dim.name: {"names": cleaning.name_set(dim.plural)} for dim in dimensions
    }
    by_dimension = records.select(
        *columns, explode_labelled_rows("dimension", name_lists)
    )
    return by_dimension.select(
        *columns, "dimension", explode("names").alias("member_name")
    )


def get_distinct_members(bronze: DataFrame, dimension: Dimension) -> DataFrame:
    """Return a dimension's distinct (``game_id``, name) pairs in all raw records, usable or not."""
    return _extract_member_pairs(bronze, dimension).distinct()


def collect_member_sets(bronze: DataFrame, dimension: Dimension) -> DataFrame:
    """Like :func:`get_distinct_members`, as one array per game, for low-cardinality dimensions."""
    names = collect_set(dimension.name_column).alias(dimension.plural)
    return _extract_member_pairs(bronze, dimension).groupBy("game_id").agg(names)


def _clean_lists(records: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    return records.withColumns(
        {dim.plural: cleaning.clean_names(dim) for dim in dimensions}
    )


def _extract_member_pairs(bronze: DataFrame, dimension: Dimension) -> DataFrame:
    raw_lists = bronze.select(col("id").alias("game_id"), dimension.plural)
    return explode_members(parse_lists(raw_lists, [dimension]), dimension)
