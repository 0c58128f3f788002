"""Tests for the crawler against a stubbed API. The URLs and the API key are fake."""

import json
from urllib.parse import parse_qs, urlsplit

from pyspark import TaskContext

from ludolake.plans.medallion.bronze import land
from ludolake.schemas import BRONZE_GAMES
from ludolake.sources.crawler import Crawler
from ludolake.sources.scratch import materialize
from tests.compare import collect_sorted_rows

URL = "https://games.example/list"
FULL = (200, '{"results": [{"id": 1}]}')
EMPTY = (200, '{"results": []}')
RATE_LIMITED = (429, None)
UNREACHABLE = (None, None)


def simulate_crawl(*responses, pages: int = 1) -> tuple[list[tuple], list[float]]:
    """Replay ``responses``; return (page, attempt, status) per request and the preceding delays."""
    response_iter, delays = iter(responses), []
    crawler = Crawler(get=lambda _: next(response_iter), sleep=delays.append)
    request_log = [
        row for page in range(1, pages + 1) for row in crawler.fetch(1, URL, page)
    ]
    return [
        (page, attempt, status) for _, page, attempt, _, status, _ in request_log
    ], delays


def crawl(spark, *pages, connections: int | None = 1, **crawler_options) -> list[tuple]:
    """Crawl a stub API serving ``pages`` and return (page, attempt, status) per request."""

    def fake_get(url: str):
        return pages[int(parse_qs(urlsplit(url).query)["page"][0]) - 1]

    crawler = Crawler(
        connections=connections, get=fake_get, sleep=lambda _: None, **crawler_options
    )
    log_df = crawler.crawl(spark.createDataFrame([(1, URL)], ["crawl_id", "url"]))
    return collect_sorted_rows(log_df, "page", "attempt", "status")


def test_crawl_stops_at_first_empty_page(spark):
    assert crawl(spark, FULL, EMPTY, FULL) == [(1, 1, 200), (2, 1, 200)]


def test_crawl_stops_at_page_limit_and_logs_truncation(spark, caplog):
    assert len(crawl(spark, FULL, FULL, FULL, connections=None, max_pages=2)) == 2
    assert "cut short at the limit of 2 pages" in caplog.text


def test_backoff_is_exponential_and_resets_per_page():
    requests, delays = simulate_crawl(
        RATE_LIMITED, UNREACHABLE, FULL, RATE_LIMITED, EMPTY, pages=2
    )
    assert requests == [
        (1, 1, 429),
        (1, 2, None),
        (1, 3, 200),
        (2, 1, 429),
        (2, 2, 200),
    ]
    assert delays == [0.1, 2, 4, 0.1, 2]


def test_retries_stop_after_five_attempts(spark):
    assert len(crawl(spark, *[RATE_LIMITED] * 9)) == 5


def test_server_error_is_not_retried(spark):
    assert crawl(spark, (500, None), FULL) == [(1, 1, 500)]


def test_api_key_is_sent_but_never_logged():
    def echo_url(url: str):
        assert parse_qs(urlsplit(url).query)["key"] == ["made-up-key"]
        return 200, json.dumps({"next": url, "results": []})

    crawler = Crawler("made-up-key", get=echo_url, sleep=lambda _: None)
    assert "made-up-key" not in repr([crawler, *crawler.fetch(1, URL, 1)])


def test_slices_are_crawled_in_tasks_and_ingested_into_bronze(spark, lake):
    def fake_get(url: str):
        params = {
            name: int(value) for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        results = [{"id": 10 * params["slice"] + params["page"]}] * (
            params["page"] <= params["slice"]
        )
        return 200, json.dumps({"results": results})

    slices_df = spark.createDataFrame(
        [(n, f"{URL}?slice={n}") for n in (1, 2)], ["crawl_id", "url"]
    )
    land(
        materialize(
            Crawler(connections=2, get=fake_get, sleep=lambda _: None).crawl(slices_df)
        ),
        lake,
    )
    assert collect_sorted_rows(lake.table("bronze", BRONZE_GAMES).read(), "id") == [
        (11,),
        (21,),
        (22,),
    ]


def test_slice_pages_are_distributed_across_tasks_and_fetched_once(
    spark, lake, tmp_path
):
    def fake_get(url: str):
        page = int(parse_qs(urlsplit(url).query)["page"][0])
        (tmp_path / f"{page}-{TaskContext.get().taskAttemptId()}").touch()
        return 200, json.dumps({"results": [{"id": page}] * (page != 7)})

    slices_df = spark.createDataFrame([(1, URL)], ["crawl_id", "url"])
    log_df = Crawler(connections=4, get=fake_get, sleep=lambda _: None).crawl(slices_df)
    log_df.collect()
    assert len({file.name.split("-")[1] for file in tmp_path.glob("*-*")}) == 8

    land(log_df, lake)
    assert collect_sorted_rows(lake.table("bronze", BRONZE_GAMES).read(), "id") == [
        (n,) for n in range(1, 7)
    ]
    assert sorted(int(file.name.split("-")[0]) for file in tmp_path.glob("*-*")) == [
        *range(1, 9)
    ]
