"""Entry points for the streaming jobs.

Each job reads an input table in ``folder`` as a file stream, writes its tables under ``root`` and
returns the main one. Rerunning with the same root resumes from the checkpoint and processes only
new files. Without a root, a new lake is created in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from ludolake.schemas import UNKNOWN_FIELDS, UNUSED_FIELDS
from ludolake.sources.inputs import read_known_keys
from ludolake.sources.lake import Lake
from ludolake.streaming import alerts, catalogue, monitors, pages
from ludolake.streaming.feed import (
    AVAILABLE_NOW,
    Pace,
    read_input_stream,
    read_stream_for_parsing,
)


def stream_land_pages(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming page responses and append their records to bronze."""
    responses = read_input_stream(spark, folder, "api_responses", pace)
    records = pages.land_pages(responses, Lake.at(spark, root), pace)
    return records.drop(*UNUSED_FIELDS, UNKNOWN_FIELDS)


def stream_crawl_progress(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each crawl's contiguous range of fetched pages as responses arrive out of order."""
    responses = read_stream_for_parsing(spark, folder, "api_responses", pace)
    return pages.track_crawls(responses, Lake.at(spark, root), pace)


def stream_latest_games(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest row per game. A late-arriving edit never overwrites a newer one."""
    updates = read_stream_for_parsing(spark, folder, "bronze_updates", pace)
    return catalogue.latest_games(updates, Lake.at(spark, root), pace)


def stream_member_counts(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain game counts per genre, platform and store. Counts can decrease when lists change."""
    updates = read_stream_for_parsing(spark, folder, "bronze_updates", pace)
    return catalogue.member_counts(updates, Lake.at(spark, root), pace)


def stream_daily_activity(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the daily volume and freshness of the update feed by event time."""
    updates = read_input_stream(spark, folder, "bronze_updates", pace)
    return monitors.daily_activity(updates, Lake.at(spark, root), pace)


def stream_rating_alerts(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a game's rating drops by at least half a point between consecutive edits."""
    updates = read_input_stream(spark, folder, "bronze_updates", pace)
    return alerts.rating_alerts(updates, Lake.at(spark, root), pace)


def stream_unknown_names(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor incoming records for genres, platforms and stores that have no surrogate key yet."""
    updates = read_stream_for_parsing(spark, folder, "bronze_updates", pace)
    known_keys = read_known_keys(spark, folder)
    return monitors.unknown_names(updates, known_keys, Lake.at(spark, root), pace)
