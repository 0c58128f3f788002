"""Streaming jobs over the log of paginated API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when
from pyspark.sql.types import StructType

from ludolake.functions.json_text import is_json_object
from ludolake.operators.joins import join_lookup
from ludolake.plans.medallion import crawls
from ludolake.plans.medallion.bronze import parse_records
from ludolake.plans.medallion.crawls import PAGE_KEY, REQUEST_KEY
from ludolake.schemas import (
    BOOLEAN,
    INT,
    LONG,
    RECORD,
    RESPONSES,
    STRING,
    TIMESTAMP,
    UNKNOWN_FIELDS,
    build_schema,
)
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize
from ludolake.streaming.feed import Pace, cached, run
from ludolake.streaming.tables import BATCH_COLUMN, AppendTable, UpsertTable

STREAMED_RECORDS = StructType(
    [*build_schema(crawl_id=LONG, page=INT, attempt=INT, slot=INT), *RECORD]
).add(UNKNOWN_FIELDS, STRING)
REQUEST_PAGE_SIZES = build_schema(
    crawl_id=LONG, page=INT, attempt=INT, fetched_at=TIMESTAMP, size=INT
)
PROGRESS = build_schema(
    crawl_id=LONG,
    next_page=INT,
    finished=BOOLEAN,
    ready_records=LONG,
    waiting_records=LONG,
    last_seen=TIMESTAMP,
)


def land_pages(responses: DataFrame, lake: Lake, trigger_config: Pace) -> DataFrame:
    """Deduplicate successful responses, append their records to bronze and return that table.

    A successful response whose body is not a JSON object goes to a quarantine table.
    """
    records = AppendTable(lake, "bronze", "streamed_games", STREAMED_RECORDS)
    quarantine = AppendTable(lake, "bronze", "streamed_responses_quarantine", RESPONSES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            records.append(parse_records(cached_df, REQUEST_KEY), batch_id)
            quarantine.append(cached_df.filter(~is_json_object(col("body"))), batch_id)

    deduplicated = responses.filter(crawls.is_ok()).dropDuplicates(list(REQUEST_KEY))
    run("land_pages", deduplicated, process_batch, lake, trigger_config)
    return records.read().drop(BATCH_COLUMN)


def track_crawls(responses: DataFrame, lake: Lake, trigger_config: Pace) -> DataFrame:
    """Upsert one :func:`compute_crawl_progress` row for each crawl that appears in a batch."""
    requests = AppendTable(
        lake, "silver", "crawl_requests", REQUEST_PAGE_SIZES, ["crawl_id"]
    )
    progress = UpsertTable(lake, "gold", "crawl_progress", PROGRESS, ["crawl_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests.append(batch_df, batch_id)
        progress.upsert(
            compute_crawl_progress(
                requests.read(keys_of=requests.written_by(batch_id))
            ),
            batch_id,
        )

    run(
        "crawl_progress",
        crawls.add_page_size(responses),
        process_batch,
        lake,
        trigger_config,
    )
    return progress.read()


def compute_crawl_progress(requests: DataFrame) -> DataFrame:
    """Find each crawl's first missing or empty page and count the records before and after it.

    A page is fetched if any attempt succeeded. Its size comes from the first successful attempt.
    """
    page_size = min_by("size", when(col("size").isNotNull(), col("attempt"))).alias(
        "size"
    )
    last_seen = F.max("fetched_at").alias("last_seen")
    pages = materialize(requests.groupBy(*PAGE_KEY).agg(page_size, last_seen))

    def count_records_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("size"))), lit(0))

    finished = (col("outcome") == "complete").alias("finished")
    return (
        join_lookup(pages, crawls.find_stop_pages(pages), "crawl_id")
        .groupBy("crawl_id", col("stop_page").alias("next_page"), finished)
        .agg(
            count_records_where(crawls.is_before_stop()).alias("ready_records"),
            count_records_where(col("page") > col("stop_page")).alias(
                "waiting_records"
            ),
            F.max("last_seen").alias("last_seen"),
        )
    )
