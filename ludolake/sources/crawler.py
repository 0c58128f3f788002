"""Crawler that fetches API pages on the executors and logs the responses.

The crawler only records the outcome of each request. Ingestion selects valid pages from the log,
so a crawl can be audited and re-ingested without calling the API again.
"""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, udtf, when

from ludolake.functions.pages import page_size
from ludolake.operators.frames import union_all
from ludolake.schemas import RESPONSES
from ludolake.sources.scratch import materialize

log = logging.getLogger(__name__)

# API limits: pages per crawl, records per page, attempts per page, and wait times in seconds.
MAX_PAGES = 400
PAGE_SIZE = 40
MAX_ATTEMPTS = 5
REQUEST_INTERVAL_SECONDS = 0.1
INITIAL_BACKOFF_SECONDS = 2.0
MAX_BACKOFF_SECONDS = 60.0
TIMEOUT_SECONDS = 30.0

# (status code, body). Both are None after a network error.
HttpResponse = tuple[int | None, str | None]


def http_get(url: str) -> HttpResponse:
    """Send a GET request. HTTP and network errors do not raise, so every outcome can be logged."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Crawler:
    """Fetches pages in ``connections`` tasks (default: one per core) under a shared rate limit."""

    key: str = field(default="", repr=False)
    max_pages: int = MAX_PAGES
    connections: int | None = None
    get: Callable[[str], HttpResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def crawl(self, slices: DataFrame) -> DataFrame:
        """Crawl each (``crawl_id``, ``url``) slice and return the request log as a temporary table.

        Each batch fetches one page per connection for every pending slice and is materialized
        immediately, so a failed task repeats only its part of that batch. A page without records
        ends its slice. The log may include later pages from that batch, which ingestion ignores.
        """
        spark = slices.sparkSession
        num_tasks = self.connections or spark.sparkContext.defaultParallelism
        crawler = replace(self, connections=num_tasks)

        @udtf(returnType=RESPONSES, useArrow=False)
        class FetchPage:
            def __init__(self):
                # Stagger task starts by one request interval to avoid bursts of requests.
                crawler.sleep(
                    REQUEST_INTERVAL_SECONDS * TaskContext.get().partitionId()
                )

            def eval(self, crawl_id: int, url: str, page: int) -> Iterator[tuple]:
                return crawler.fetch(crawl_id, url, page)

        requests = FetchPage(*(col(name).outer() for name in ("slice", "url", "due")))
        partition_id = (col("slice") % num_tasks + col("due")).cast("int")
        record_count = when(
            col("status") == HTTPStatus.OK.value, page_size(col("body"))
        )
        pending = slices.select(col("crawl_id").alias("slice"), "url")
        batches = [spark.createDataFrame([], RESPONSES)]
        for first_page in range(1, self.max_pages + 1, num_tasks):
            last_page = min(first_page + num_tasks - 1, self.max_pages)
            pages = pending.withColumn(
                "due", explode(sequence(lit(first_page), lit(last_page)))
            )
            responses = materialize(
                pages.repartitionById(num_tasks, partition_id).lateralJoin(requests)
            )
            batches.append(responses.select(*RESPONSES.names))
            nonempty_page_counts = (
                responses.filter(record_count > 0).groupBy("slice", "url").count()
            )
            pending = materialize(
                nonempty_page_counts.filter(col("count") > last_page - first_page).drop(
                    "count"
                )
            )
            if pending.isEmpty():
                break
        for crawl_id, _ in pending.collect():
            log.warning(
                "crawl %d is cut short at the limit of %d pages",
                crawl_id,
                self.max_pages,
            )
        return union_all(batches)

    def fetch(self, crawl_id: int, url: str, page: int) -> Iterator[tuple]:
        """Fetch a page and yield one log row per attempt."""
        for attempt, (status, body) in enumerate(self._tries(url, page), start=1):
            yield crawl_id, page, attempt, datetime.now(UTC), status, self._without_key(
                body
            )

    def _tries(self, url: str, page: int) -> Iterator[HttpResponse]:
        """Yield a page's responses, retrying network errors and 429s with exponential backoff."""
        params = {"page": page, "page_size": PAGE_SIZE} | (
            {"key": self.key} if self.key else {}
        )
        page_url = url + ("&" if "?" in url else "?") + urlencode(params)
        backoffs = [
            min(INITIAL_BACKOFF_SECONDS * 2**n, MAX_BACKOFF_SECONDS)
            for n in range(MAX_ATTEMPTS - 1)
        ]
        for delay in [REQUEST_INTERVAL_SECONDS * (self.connections or 1), *backoffs]:
            self.sleep(delay)
            status, body = self.get(page_url)
            yield status, body
            if status not in (None, HTTPStatus.TOO_MANY_REQUESTS):
                return

    def _without_key(self, body: str | None) -> str | None:
        """Redact the API key, which is echoed in pagination links and must not be logged."""
        return (
            body.replace(f"key={quote_plus(self.key)}", "key=")
            if body and self.key
            else body
        )
