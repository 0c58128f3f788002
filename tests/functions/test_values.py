"""Table-driven tests for scalar column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ludolake.functions import calendar, cleaning, numbers, text, titles


@pytest.fixture
def check(spark):
    def assert_cases(expression, data_type: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        results = [
            result for (result,) in input_df.select(expression(col("value"))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_only_spaces_are_blank(check):
    check(
        cleaning.blank_to_null,
        "string",
        {"": None, "  ": None, "\t": "\t", " a ": " a "},
    )


def test_nan_becomes_null(check):
    check(cleaning.nan_to_null, "double", {float("nan"): None, None: None, -1.0: -1.0})


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "",
        "2021-02-29",
        "2020-1-5",
        "2020",
        " 2020-01-05",
        "2020-01-05\n",
        "0000-01-01",
    ]
    valid = {"2020-02-29": date(2020, 2, 29), "9999-12-31": date(9999, 12, 31)}
    check(cleaning.parse_date, "string", dict.fromkeys(invalid) | valid)


def test_missing_age_rating_defaults_to_everyone(check):
    # The truncated JSON object is synthetic.
    unrated = [
        None,
        "",
        '{"name": " "}',
        '{"name": "Not Rated"}',
        '{"name": "Teen", "sl',
    ]
    rated = {'{"name": "Teen"}': "Teen", '{"name": "not rated"}': "not rated"}
    check(
        lambda value: cleaning.age_rating_or_default(cleaning.raw_age_rating(value)),
        "string",
        dict.fromkeys(unrated, "Everyone") | rated,
    )


def test_rounding_uses_binary_float_value(check):
    check(
        lambda value: numbers.round_half_up(value, 2),
        "double",
        {1.005: 1.0, 0.125: 0.13},
    )


def test_rating_buckets_round_half_up(check):
    buckets = {0.2: "0.0", 0.25: "0.5", 3.24: "3.0", 3.25: "3.5", 5.0: "5.0"}
    check(
        numbers.rating_bucket,
        "double",
        {key: Decimal(value) for key, value in buckets.items()},
    )


def test_powers_of_two_are_exact_for_large_numbers(check):
    check(
        numbers.power_of_two_floor,
        "long",
        {1: 1, 7: 4, 8: 8, 2**62 - 1: 2**61, 2**62: 2**62},
    )


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        ("%", {"": True, None: False}),
        (
            "Box _",
            {"Box 1": True, "Box \U0001f3ae": True, "Box 12": False, "box 1": False},
        ),
        ("a\\%", {"a\\b": True, "a%": False}),
        ("it's\\", {"it's\\": True, "it's": False}),
        ("a%b", {"a\nb": True, "abc": False}),
    ],
)
def test_like_patterns_match_full_value_without_escaping(check, pattern, cases):
    check(lambda value: text.matches(value, pattern), "string", cases)


def test_only_ascii_letters_are_lowercased(check):
    check(text.ascii_lower, "string", {"ØRE Åb": "Øre Åb"})


def test_utc_week_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    weeks = {
        datetime(2026, 1, 11, 23, 59, tzinfo=UTC): date(2026, 1, 5),
        datetime(1969, 12, 28, 12, tzinfo=UTC): date(1969, 12, 22),
    }
    check(calendar.utc_week, "timestamp", weeks)


def test_series_entries_share_title_stem(check):
    entries = [
        "Iron Tide",
        "The Iron Tide III: Aftermath",
        "IRON TIDE (Remade)",
        " Iron Tide 2 HD",
    ]
    edge_cases = {"1944": "1944", "Mix": "mix", "?!": None}
    check(titles.title_stem, "string", dict.fromkeys(entries, "iron tide") | edge_cases)


def test_entry_kind_is_derived_from_title(check):
    kinds = {
        "Tide": "title",
        "Tide IV": "sequel",
        "Tide Deluxe": "edition",
        "Tide HD": "remake",
    }
    check(titles.entry_kind, "string", kinds)
