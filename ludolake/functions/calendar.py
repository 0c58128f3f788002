"""Helpers for release years and UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Release dates from this year on are placeholders for unscheduled games.
FIRST_PLACEHOLDER_YEAR = 2029
ERA_YEARS = 3


def to_whole_units(micros: Column, micros_per_unit: int) -> Column:
    """Floor-divide a duration into whole units, using integer arithmetic to avoid precision loss."""
    return call_function(
        "div", micros - pmod(micros, lit(micros_per_unit)), lit(micros_per_unit)
    )


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        to_whole_units(unix_micros(moment), MICROS_PER_DAY).cast("int")
    )


def utc_week(moment: Column) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return trunc(utc_day(moment), "week")


def utc_month(moment: Column) -> Column:
    """Return the first day of the UTC month containing a timestamp."""
    return trunc(utc_day(moment), "month")


def year_label(date: Column, undated: str) -> Column:
    """Return the year as a string, or the ``undated`` label if the date is null."""
    return coalesce(year(date).cast("string"), lit(undated))


def timeline_year(release_date: Column) -> Column:
    """Return the release year for timelines, or null for missing and placeholder dates."""
    return when(year(release_date) < FIRST_PLACEHOLDER_YEAR, year(release_date))


def era(release_date: Column) -> Column:
    """Return the first year of the release date's ``ERA_YEARS``-year bucket, or 'undated'."""
    first_year = year(release_date) - pmod(year(release_date), lit(ERA_YEARS))
    return coalesce(first_year.cast("string"), lit("undated"))
