"""Test the full load on handcrafted rows. The malformed response bodies and lists are synthetic."""

import json
import logging
from pathlib import Path

import pytest

from ludolake import schemas
from ludolake.plans.medallion import queries
from ludolake.plans.medallion.bronze import FAILED_CRAWLS_TABLE
from ludolake.schemas import BRONZE_GAMES, GOLD
from tests.builders import bronze, api_record, api_response, served
from tests.compare import collect_sorted_rows


def test_ingests_pages_until_each_crawl_terminates(spark, folder_of, lake, caplog):
    responses = [
        api_response(1, 1, [api_record(11, tags=["Cosy"]), api_record(11)]),
        api_response(1, 2, [], status=429),
        api_response(1, 2, [api_record(12)], attempt=2),
        api_response(1, 2, [api_record(99)], attempt=3),
        api_response(1, 3, []),
        api_response(1, 4, [api_record(99)]),
        api_response(2, 1, [api_record(21)]),
        api_response(2, 1, [api_record(21)]),
        api_response(2, 3, [api_record(99)]),
        api_response(3, 1, [api_record(99)]),
        api_response(3, 2, [], body="<html>"),
        api_response(4, 1, [api_record(99)], attempt=6),
    ]
    result_df = queries.ingest_pages_to_bronze(
        spark, folder_of(api_responses=responses), lake.root
    )

    expected = [(1, 1, 1, 11), (1, 1, 2, 11), (1, 2, 1, 12), (2, 1, 1, 21)]
    assert collect_sorted_rows(result_df, "crawl_id", "page", "slot", "id") == expected
    bronze_df = lake.table("bronze", BRONZE_GAMES).read()
    assert bronze_df.columns == [*schemas.LANDED_BRONZE.names, schemas.UNKNOWN_FIELDS]
    assert json.loads(collect_sorted_rows(bronze_df, "tags")[-1][0]) == [
        {"name": "Cosy"}
    ]
    assert collect_sorted_rows(lake.table("bronze", FAILED_CRAWLS_TABLE).read()) == [
        (3, 2),
        (4, 1),
    ]
    assert "crawl 3 at page 2, crawl 4 at page 1" in caplog.text
    assert "1 crawls end before an empty page" in caplog.text
