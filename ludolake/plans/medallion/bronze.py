"""Bronze ingestion: parse logged page responses into one row per delivered record."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, posexplode

from ludolake.functions.binding import let
from ludolake.functions.json_text import FIELDS, describe_fields, marked, parse_json
from ludolake.functions.pages import fields_to_record, parse_page_fields, unknown_fields
from ludolake.operators.frames import run_in_parallel
from ludolake.plans.medallion import crawls
from ludolake.plans.medallion.crawls import PAGE_KEY, REQUEST_KEY, is_before_stop
from ludolake.schemas import BRONZE_GAMES, UNKNOWN_FIELDS
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import (
    materialize,
    materialize_and_measure,
    temporary_tables,
)
from ludolake.sources.tables import Manifest

log = logging.getLogger(__name__)

FAILED_CRAWLS_TABLE = "failed_crawls"
TABLES = (BRONZE_GAMES, FAILED_CRAWLS_TABLE)
MAX_LOGGED_FAILURES = 100


def parse_records(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode responses into one row per result, with the keys, a 1-based ``slot`` and the record.

    Fields that are not in the schema are collected in the JSON object ``unknown_fields``.
    """
    exploded = posexplode(parse_page_fields(col("body"))).alias("index", "fields")
    return responses.select(*keys, exploded).select(
        *keys,
        (col("index") + 1).alias("slot"),
        inline(array(fields_to_record(col("fields")))),
        unknown_fields(col("fields")).alias(UNKNOWN_FIELDS),
    )


def extract_unknown_fields(bronze: DataFrame) -> DataFrame:
    """Return one row per record and unknown field, with its name, JSON type and JSON value."""
    fields = parse_json(marked(col(UNKNOWN_FIELDS)), FIELDS)
    values = inline(
        let(fields, lambda parsed: describe_fields(parsed, with_values=True))
    )
    return bronze.filter(col(UNKNOWN_FIELDS).isNotNull()).select(
        *PAGE_KEY, "slot", "id", values
    )


@temporary_tables()
def land(responses: DataFrame, lake: Lake, stamp: str = "") -> list[Manifest]:
    """Overwrite the bronze table with the records that each crawl fetched before its stop page.

    A crawl that stops at a failed page is missing an unknown number of records. It is excluded
    from bronze and recorded, with that page, in the ``failed_crawls`` table.
    """
    pages = materialize(crawls.get_terminal_responses(crawls.add_page_size(responses)))
    stop_pages, unfinished_count = materialize_and_measure(
        crawls.find_stop_pages(pages), count_if(col("outcome") == "unfinished")
    )
    if unfinished_count:
        log.warning(
            "%d crawls end before an empty page, so they may be cut short",
            unfinished_count,
        )
    is_failed = col("outcome") == "failed"

    valid_crawls = stop_pages.filter(~is_failed).withColumnRenamed("crawl_id", "ended")
    valid_pages = pages.join(
        valid_crawls, [col("crawl_id") == col("ended"), is_before_stop()], "semi"
    )
    unique, duplicates = (
        responses.select(*REQUEST_KEY, "body").join(
            valid_pages.filter(condition), list(REQUEST_KEY), "semi"
        )
        for condition in ("copies = 1", "copies > 1")
    )
    # Only bodies logged more than once need to be shuffled for deduplication.
    deduplicated = unique.union(duplicates.distinct())

    tables = {
        BRONZE_GAMES: parse_records(deduplicated, PAGE_KEY),
        FAILED_CRAWLS_TABLE: stop_pages.filter(is_failed).select(
            "crawl_id", "stop_page"
        ),
    }
    games_manifest, failures_manifest = run_in_parallel(
        lake.spark,
        lambda name: lake.table("bronze", name).write(tables[name], stamp),
        TABLES,
    )
    if failures_manifest.rows:
        _log_failed_crawls(lake, failures_manifest.rows)
    return [games_manifest, failures_manifest]


def _log_failed_crawls(lake: Lake, count: int) -> None:
    table = lake.table("bronze", FAILED_CRAWLS_TABLE)
    failures = table.read().orderBy("crawl_id").take(MAX_LOGGED_FAILURES)
    details = ", ".join(
        f"crawl {crawl_id} at page {page}" for crawl_id, page in failures
    )
    log.warning(
        "%d crawls failed and landed nothing (all in %s): %s",
        count,
        table.path,
        details,
    )
