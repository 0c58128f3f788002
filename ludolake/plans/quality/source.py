"""Audits of the paginated source API, based on the request log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    try_add,
    try_subtract,
    unix_micros,
    when,
)

from ludolake.functions.calendar import MICROS_PER_SECOND
from ludolake.functions.pages import (
    reported_record_count,
    page_field_types,
    page_records,
    page_size,
)
from ludolake.operators.frames import named, union_all
from ludolake.operators.joins import join_lookup
from ludolake.operators.ordering import with_row_numbers
from ludolake.operators.picks import first_per_key
from ludolake.operators.quantiles import Histogram
from ludolake.plans.medallion import crawls
from ludolake.plans.medallion.crawls import PAGE_KEY, REQUEST_KEY
from ludolake.schemas import LONG, build_schema
from ludolake.sources.crawler import INITIAL_BACKOFF_SECONDS, MAX_BACKOFF_SECONDS
from ludolake.sources.scratch import materialize, materialize_and_measure


def audit_crawls(responses: DataFrame) -> DataFrame:
    """Report each crawl's outcome, stop page, records fetched before that page, and retry counts."""
    requests = crawls.add_page_size(responses).drop("fetched_at").distinct()
    counters = {
        "requests": count("*"),
        "rate_limited": count_if(crawls.is_rate_limited()),
        "network_errors": count_if(col("status").isNull()),
    }
    pages = materialize(
        requests.groupBy(*PAGE_KEY).agg(
            crawls.first_terminal_response_size().alias("size"), *named(counters)
        )
    )
    records_before_stop = when(crawls.is_before_stop(), col("size")).otherwise(0)
    return (
        join_lookup(pages, crawls.find_stop_pages(pages), "crawl_id")
        .groupBy("crawl_id", "outcome", "stop_page")
        .agg(
            F.sum(records_before_stop).alias("record_count"),
            count_if(col("page") > col("stop_page")).alias("ignored_pages"),
            *[F.sum(name).alias(name) for name in counters],
        )
    )


def compute_crawl_coverage(responses: DataFrame) -> DataFrame:
    """Compare each non-failed crawl's ingested games with the total reported on its first page.

    Pagination shifts when the catalogue changes during a crawl, so some games are duplicated and
    others are skipped. ``missing_games`` is null if the API reported no total.
    """
    body = when(crawls.is_terminal_response() & crawls.is_ok(), col("body"))
    parsed_columns = {
        "size": page_size(body),
        "ids": page_records(body, build_schema(id=LONG))["id"],
        "announced": when(col("page") == 1, reported_record_count(body)),
    }
    requests = responses.select(*REQUEST_KEY, "status", *named(parsed_columns))
    pages = materialize(
        first_per_key(requests, PAGE_KEY, [~crawls.is_terminal_response(), "attempt"])
    )
    shortfall = try_subtract("announced_games", "landed_games")
    return (
        join_lookup(
            pages,
            crawls.find_stop_pages(pages).filter(col("outcome") != "failed"),
            "crawl_id",
        )
        .withColumn("id", explode_outer(when(crawls.is_before_stop(), col("ids"))))
        .groupBy("crawl_id", "outcome")
        .agg(
            F.max("announced").alias("announced_games"),
            count_distinct("id").alias("landed_games"),
            (count("id") - count_distinct("id")).alias("repeated_records"),
        )
        .withColumn("missing_games", when(shortfall < 0, 0).otherwise(shortfall))
    )


def audit_retries(responses: DataFrame) -> DataFrame:
    """Report requests, successes and median time since the previous attempt, by attempt number.

    A retry counts as ``too_early`` if it completed before its required backoff had elapsed.
    """
    requests = responses.select(*REQUEST_KEY, "fetched_at", "status").distinct()
    next_attempt = try_add("attempt", lit(1)).alias("attempt")
    previous_attempts = requests.select(
        *PAGE_KEY, next_attempt, col("fetched_at").alias("tried_at")
    )
    gap_seconds = (
        unix_micros("fetched_at") - unix_micros("tried_at")
    ) / MICROS_PER_SECOND
    backoff = least(
        INITIAL_BACKOFF_SECONDS * F.pow(2, col("attempt") - 2.0),
        lit(MAX_BACKOFF_SECONDS),
    )
    flags = {"succeeded": crawls.is_ok(), "too_early": gap_seconds < backoff}
    flagged = requests.join(previous_attempts, list(REQUEST_KEY), "left").select(
        "attempt",
        gap_seconds.alias("gap"),
        *[
            when(predicate, 1).otherwise(0).alias(name)
            for name, predicate in flags.items()
        ],
    )
    gap_histogram = Histogram.of(flagged, ["attempt"], "gap", lit(1), sums=list(flags))
    totals = [
        F.sum("weight").alias("requests"),
        *[F.sum(name).alias(name) for name in flags],
    ]
    return gap_histogram.quantiles({"median_gap_seconds": 0.5}, *totals)


def profile_api_fields(
    responses: DataFrame, bronze_columns: Sequence[str]
) -> DataFrame:
    """Return the record count and first-seen time per field and JSON type, including 'absent'.

    Records are first reduced to their layouts (field names and types, without values), so response
    bodies are never shuffled. Layouts are numbered in first-seen order. A field is first absent at
    the first gap in its layout numbers, which avoids joining fields to the layouts that lack them.
    """
    field_types = page_field_types(col("body")).alias("layouts")
    pages = responses.filter(crawls.is_ok()).select(
        *REQUEST_KEY, "fetched_at", field_types
    )
    layouts = (
        pages.dropDuplicates(list(REQUEST_KEY))
        .select(explode(array_compact("layouts")).alias("layout"), "fetched_at")
        .groupBy("layout")
        .agg(count("*").alias("records"), F.min("fetched_at").alias("first_seen"))
    )
    numbered_layouts, total_records = materialize_and_measure(
        with_row_numbers(layouts, "age", ["first_seen", "layout"]), F.sum("records")
    )
    fields = numbered_layouts.select("age", "records", "first_seen", inline("layout"))
    present = fields.groupBy("field_name", "json_type").agg(
        F.sum("records").alias("record_count"), F.min("first_seen").alias("first_seen")
    )

    gap_candidates = explode(array(lit(1), col("age") + 1)).alias("age")
    first_gap = F.min(when(col("records").isNull(), col("age")))
    gaps = (
        union_all([fields, fields.select("field_name", gap_candidates)])
        .groupBy("field_name", "age")
        .agg(F.max("records").alias("records"))
        .groupBy("field_name")
        .agg(
            first_gap.alias("age"),
            ((total_records or 0) - F.sum("records")).alias("record_count"),
        )
    )
    absent = join_lookup(gaps, numbered_layouts, "age").withColumn(
        "json_type", lit("absent")
    )
    return present.union(absent.select(*present.columns)).withColumn(
        "in_bronze", col("field_name").isin(*bronze_columns)
    )
