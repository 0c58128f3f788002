"""Entry points for the incremental jobs.

``folder`` contains the read-only input tables. ``root`` is the output storage root; if omitted,
a new lake is created in the cluster's shared folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.calendar import utc_day
from ludolake.operators.frames import union_all
from ludolake.operators.pairs import to_member_schema
from ludolake.plans.incremental import diff, drift, history
from ludolake.schemas import (
    BRONZE_GAMES,
    DIMENSIONS,
    GOLD,
    GOLD_COLUMNS,
    LIST_COLUMNS,
    UNUSED_FIELDS,
)
from ludolake.sources.gold import Gold, serving_table
from ludolake.sources.inputs import (
    input_fingerprint,
    read_validated_input,
    read_input,
    read_known_keys,
    read_input_for_parsing,
)
from ludolake.sources.lake import Lake
from ludolake.sources.tables import get_common_input_version


def refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report which served games a full bronze load would add, remove, update or leave unchanged."""
    bronze = read_input_for_parsing(spark, folder, BRONZE_GAMES)
    return diff.compute_refresh_diff(bronze, Gold.served(spark, folder).games)


def load_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift a full bronze load would cause in each chart, to detect a biased crawl."""
    return drift.compute_load_drift(
        read_input_for_parsing(spark, folder, BRONZE_GAMES), Gold.served(spark, folder)
    )


def game_attribute_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each game's title, release date and age rating."""
    table = Lake.at(spark, root).table("silver", history.HISTORY_TABLE)
    table.write(history.build_attribute_history(_read_updates(spark, folder)))
    return table.read()


def release_slips(spark: SparkSession, folder: str) -> DataFrame:
    """Return games whose release date was postponed or brought forward, with the shift in days."""
    return history.find_release_date_changes(_read_updates(spark, folder))


def month_end_metrics(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write a snapshot of every game's metrics at the end of each month."""
    return history.write_month_end_snapshots(
        _read_updates(spark, folder), Lake.at(spark, root)
    )


def weekly_trending_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten games that gained the most library additions in each week."""
    return history.rank_weekly_trending_games(_read_updates(spark, folder))


def _read_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "bronze_updates")
