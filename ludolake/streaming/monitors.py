"""Streaming jobs that monitor the update feed's volume, freshness and unknown dimension members.

Both jobs are stateful aggregations, so a batch reads only its own rows and their state.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from ludolake.functions.calendar import MICROS_PER_SECOND, utc_day, to_whole_units
from ludolake.operators.frames import explode_labelled_rows, union_all
from ludolake.operators.pairs import MEMBER_KEY, to_member_schema
from ludolake.operators.records import explode_all_members, parse_lists
from ludolake.schemas import Dimension
from ludolake.sources.lake import Lake
from ludolake.streaming.feed import Pace, run, deduplicate_with_salt
from ludolake.streaming.tables import UpsertTable

LATE_AFTER_SECONDS = 3600


def daily_activity(updates: DataFrame, lake: Lake, trigger_config: Pace) -> DataFrame:
    """Aggregate updates, games and delays by UTC edit date. Late rows update their edit date."""
    delay = unix_micros("received_at") - unix_micros("updated")
    update_delays = updates.dropna(subset=["updated"]).select(
        "update_no",
        "id",
        utc_day(col("updated")).alias("edit_date"),
        delay.alias("delay"),
    )
    is_late = _is_subject("update") & (
        col("delay") > LATE_AFTER_SECONDS * MICROS_PER_SECOND
    )
    daily_metrics = (
        _deduplicate_updates_and_games(update_delays, ["edit_date"])
        .groupBy("edit_date")
        .agg(
            *_distinct_counts(),
            count_if(is_late).alias("late_count"),
            F.max(to_whole_units(col("delay"), MICROS_PER_SECOND)).alias(
                "max_delay_seconds"
            ),
        )
    )
    return _upsert_streaming_totals(
        "daily_activity", daily_metrics, ["edit_date"], lake, trigger_config
    )


def unknown_names(
    updates: DataFrame,
    known_keys: Mapping[Dimension, DataFrame],
    lake: Lake,
    trigger_config: Pace,
) -> DataFrame:
    """Track member names with no known key across all updates, including unusable ones."""
    known_members = union_all(
        to_member_schema(keys, dimension) for dimension, keys in known_keys.items()
    )
    members = explode_all_members(
        parse_lists(updates), "update_no", "id", "received_at"
    )
    unknown_members = (
        _deduplicate_updates_and_games(
            members.join(known_members, list(MEMBER_KEY), "anti"), MEMBER_KEY
        )
        .groupBy(*MEMBER_KEY)
        .agg(F.min("received_at").alias("first_received"), *_distinct_counts())
    )
    return _upsert_streaming_totals(
        "unknown_names", unknown_members, MEMBER_KEY, lake, trigger_config
    )


def _deduplicate_updates_and_games(
    updates: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct update and one per distinct game within each group.

    Structured Streaming does not support distinct counts, but it does support deduplication.
    """
    subjects = {"update": {"key": col("update_no")}, "game": {"key": col("id")}}
    exploded = updates.select("*", explode_labelled_rows("subject", subjects))
    return deduplicate_with_salt(exploded, [*group_keys, "subject", "key"])


def _is_subject(subject: str) -> Column:
    return col("subject") == subject


def _distinct_counts() -> list[Column]:
    return [
        count_if(_is_subject(subject)).alias(f"{subject}_count")
        for subject in ("update", "game")
    ]


def _upsert_streaming_totals(
    name: str, totals: DataFrame, keys: Sequence[str], lake: Lake, trigger_config: Pace
) -> DataFrame:
    table = UpsertTable(lake, "gold", name, totals.schema, keys)
    run(name, totals, table.upsert, lake, trigger_config)
    return table.read()
