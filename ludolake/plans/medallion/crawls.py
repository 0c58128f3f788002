"""Determine each crawl's stop page from its request log.

A crawl fetches pages 1, 2, ... and stops at the first page with no records. Only the size of each
body is kept, and all steps are aggregations, so a very long crawl is distributed over many tasks.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    try_add,
    when,
)

from ludolake.functions.pages import page_size
from ludolake.operators.frames import union_all
from ludolake.operators.picks import first_per_key
from ludolake.sources.crawler import MAX_ATTEMPTS

PAGE_KEY = ("crawl_id", "page")
REQUEST_KEY = (*PAGE_KEY, "attempt")


def is_ok() -> Column:
    return col("status") == HTTPStatus.OK.value


def is_rate_limited() -> Column:
    return col("status") == HTTPStatus.TOO_MANY_REQUESTS.value


def is_terminal_response() -> Column:
    """Check whether a response ends its page's retries. Network errors and rate limits do not."""
    return (
        (col("attempt") <= MAX_ATTEMPTS)
        & col("status").isNotNull()
        & ~is_rate_limited()
    )


def add_page_size(responses: DataFrame) -> DataFrame:
    """Replace each response body with its ``size``, which is null unless it is a valid page."""
    return responses.withColumn("size", when(is_ok(), page_size(col("body")))).drop(
        "body"
    )


def first_terminal_response_size() -> Column:
    """Aggregate to the ``size`` of a page's first terminal response, or null for a failed page."""
    return min_by("size", when(is_terminal_response(), col("attempt")))


def get_terminal_responses(responses_with_size: DataFrame) -> DataFrame:
    """Return ``attempt``, ``size`` and logged ``copies`` of each page's first terminal response."""
    first_terminal = min_by(
        struct("attempt", "size", "copies"),
        when(is_terminal_response(), col("attempt")),
    )
    requests = responses_with_size.groupBy(*REQUEST_KEY, "status", "size").agg(
        count("*").alias("copies")
    )
    return (
        requests.groupBy(*PAGE_KEY)
        .agg(first_terminal.alias("answer"))
        .select(*PAGE_KEY, "answer.*")
    )


def find_stop_pages(pages: DataFrame) -> DataFrame:
    """Find each crawl's ``stop_page`` and ``outcome`` from the ``size`` of its logged pages.

    The stop page is the first that is empty ('complete'), invalid ('failed') or missing from the
    log ('unfinished'). A missing stop page must be page 1 or directly follow a logged page.
    """
    logged = pages.select(*PAGE_KEY, "size", lit(True).alias("logged"))
    expected_page = explode(array(lit(1), try_add("page", lit(1)))).alias("page")
    without_records = (
        union_all([logged, pages.select("crawl_id", expected_page)])
        .filter(col("page") >= 1)
        .groupBy(*PAGE_KEY)
        .agg(F.max("size").alias("size"), F.max("logged").alias("logged"))
        .filter(coalesce("size", lit(0)) == 0)
    )
    outcome = (
        when(col("size") == 0, "complete")
        .when(col("logged"), "failed")
        .otherwise("unfinished")
    )
    stop_pages = first_per_key(without_records, ["crawl_id"], ["page"])
    return stop_pages.select(
        "crawl_id", col("page").alias("stop_page"), outcome.alias("outcome")
    )


def is_before_stop() -> Column:
    """Check whether ``1 <= page < stop_page`` for a page joined to its crawl's stop page."""
    return col("page").between(1, col("stop_page") - 1)
