"""Test URL list filtering. All URLs and list entries are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import timestamp_seconds, unix_seconds

from ludolake.llm.url_lists import (
    VERDICT_COLUMNS,
    apply_url_list,
    build_validity_intervals,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import assert_extra_columns_preserved, with_conflicting_columns

ACTIONS = ("remove", "allow", "block")


def make_entries_df(spark, rows):
    df = spark.createDataFrame(
        rows, "pattern string, action string, category string, at long"
    )
    return df.withColumn("listed_at", timestamp_seconds("at"))


def evaluate_captures(spark, captures, entries):
    df = with_conflicting_columns(
        spark.createDataFrame(captures, "url string, at long")
    )
    captures_df = df.withColumn("fetched_at", timestamp_seconds("at"))
    return apply_url_list(captures_df, make_entries_df(spark, entries))


def brute_force_url_match(host, path, fetched_at, entries):
    latest_entries = {}
    for entry in sorted(entries, key=lambda e: (e[3], ACTIONS.index(e[1]), e[2])):
        if entry[3] <= fetched_at:
            latest_entries[entry[0]] = entry
    matches = []
    for pattern, action, category, _ in latest_entries.values():
        domain, slash, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{path_prefix}/"
        )
        if is_match and action != "remove":
            matches.append(
                (len(domain), len(path_prefix), action == "block", pattern, category)
            )
    return max(matches)[2:] if matches else (False, None, None)


def test_verdicts_match_brute_force_with_skewed_hosts(spark):
    choice = random.Random(0).choice
    random_timestamp = random.Random(1).randrange
    hosts = ["hot.test"] * 4 + [
        "a.hot.test",
        "b.a.hot.test",
        "shot.test",
        "rare.example",
    ]
    paths = ["", "", "/news", "/news/today", "/newsroom"]
    entries = [
        (
            choice(hosts) + choice(paths),
            choice(ACTIONS),
            choice("xy"),
            20 + random_timestamp(80),
        )
        for _ in range(150)
    ]
    captures = [
        (choice(hosts), choice(paths), random_timestamp(120)) for _ in range(3_000)
    ]
    result = evaluate_captures(
        spark,
        [(f"http://{host}{path}", fetched_at) for host, path, fetched_at in captures],
        entries,
    )
    assert Counter(
        collect_sorted_rows(result, "url", "at", "blocked", "pattern", "category")
    ) == Counter(
        (
            f"http://{host}{path}",
            fetched_at,
            *brute_force_url_match(host, path, fetched_at, entries),
        )
        for host, path, fetched_at in captures
    )
    assert_extra_columns_preserved(result, VERDICT_COLUMNS)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result))


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("HTTPS://Bad.Test:80/", "BLOCK", "spam", 10),
        ("bad.test", "remove", None, 10),
        ("bad.test", "remove", None, 20),
        *[("bad.test", "block", None, 30)] * 2,
        ("bad.test", "shrug", None, 40),
        ("bad.test", None, None, 40),
        ("bad.test", "allow", None, None),
        (None, "block", None, 1),
        ("/path", "block", None, 1),
    ]
    intervals = build_validity_intervals(make_entries_df(spark, entries))
    epoch_columns = {name: unix_seconds(name) for name in ("valid_from", "valid_to")}
    assert collect_sorted_rows(intervals.withColumns(epoch_columns)) == [
        ("bad.test", "block", None, 30, None),
        ("bad.test", "block", "spam", 10, 20),
    ]


def test_edge_case_urls_and_interval_boundaries(spark):
    expected = {
        ("bad.test", 9): False,
        ("bad.test", 10): True,
        ("bad.test", 20): False,
        ("bad.test", None): False,
        (" HTTPS://someone@WWW.Bad.Test.:8080//a?b#c", 15): True,
        ("http://" + "x." * 5_000 + "bad.test" + "/y" * 5_000, 15): True,
        ("http://bad.test@good.test/bad.test", 15): False,
        ("http://[::1]:80/", 15): False,
        ("", 15): False,
        (None, 15): False,
    }
    entries = [("bad.test", "block", None, 10), ("bad.test", "remove", None, 20)]
    result = evaluate_captures(spark, list(expected), entries).collect()
    assert {(row.url, row.at): row.blocked for row in result} == expected


def test_empty_inputs(spark):
    assert evaluate_captures(spark, [], [("a.test", "block", None, 1)]).collect() == []
    assert collect_sorted_rows(
        evaluate_captures(spark, [("a.test", 5)], []), "blocked", "pattern"
    ) == [(False, None)]
