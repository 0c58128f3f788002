"""Measure record loss between the response log and silver, and from late-arriving feed updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    unix_micros,
    when,
)

from ludolake.functions.calendar import MICROS_PER_SECOND
from ludolake.operators.frames import explode_labelled_rows, named
from ludolake.operators.joins import join_lookup
from ludolake.operators.records import with_usable_flag
from ludolake.plans.medallion import crawls
from ludolake.plans.medallion.bronze import parse_records
from ludolake.plans.medallion.crawls import PAGE_KEY, REQUEST_KEY
from ludolake.sources.scratch import materialize

# Allowed lateness values that a feed consumer might use, in seconds.
LATENESS_THRESHOLDS_SECONDS = {
    "minute": 60,
    "hour": 3600,
    "day": 86_400,
    "week": 604_800,
    "fortnight": 1_209_600,
}


def reconcile_record_counts(responses: DataFrame) -> DataFrame:
    """Count the received records dropped at each ``step`` of a full load, and those kept.

    Every result of every distinct successful request is counted under exactly one ``fate``. The
    'kept' records are the rows of the games table.
    """
    first_terminal_attempt = F.min(
        when(crawls.is_terminal_response(), col("attempt"))
    ).alias("answer")
    responses_with_size = crawls.add_page_size(responses)
    pages = materialize(
        responses_with_size.groupBy(*PAGE_KEY).agg(
            crawls.first_terminal_response_size().alias("size"), first_terminal_attempt
        )
    )
    pages_with_outcome = join_lookup(pages, crawls.find_stop_pages(pages), "crawl_id")
    parsed_records = with_usable_flag(
        parse_records(responses.filter(crawls.is_ok()), REQUEST_KEY)
    )
    records = parsed_records.select(*REQUEST_KEY, "slot", "id", "usable").distinct()

    drop_conditions = {
        "not_the_answer": ~col("attempt").eqNullSafe(col("answer")),
        "failed_crawl": col("outcome") == "failed",
        "after_stop": ~crawls.is_before_stop(),
        "no_id": col("id").isNull(),
        "unusable": ~col("usable"),
    }
    drop_reason = coalesce(
        *[when(condition, name) for name, condition in drop_conditions.items()]
    )
    classified_records = records.join(pages_with_outcome, list(PAGE_KEY)).withColumn(
        "removal", drop_reason
    )
    valid_id = when(col("removal").isNull(), col("id"))
    counts = {name: count_if(col("removal") == name) for name in drop_conditions} | {
        "duplicate": F.count(valid_id) - count_distinct(valid_id),
        "kept": count_distinct(valid_id),
    }
    step_metrics = {
        name: {"step": lit(step), "record_count": count}
        for step, (name, count) in enumerate(counts.items(), start=1)
    }
    return classified_records.select(explode_labelled_rows("fate", step_metrics))


def measure_feed_lateness(updates: DataFrame) -> DataFrame:
    """Count updates whose edit-to-arrival delay exceeds each ``deadline``, and the games affected.

    This is what a consumer would lose by dropping late data. Edits with no timestamp are excluded.
    """
    delay = unix_micros("received_at") - unix_micros("updated")
    update_delays = (
        updates.select("update_no", "id", delay.alias("delay")).dropna().distinct()
    )
    late_counts = {
        name: count_if(col("delay") > seconds * MICROS_PER_SECOND)
        for name, seconds in LATENESS_THRESHOLDS_SECONDS.items()
    }
    per_game = update_delays.groupBy("id").agg(
        F.count("*").alias("updates"), *named(late_counts)
    )
    lateness_metrics = {
        name: {
            "late_updates": coalesce(F.sum(name), lit(0)),
            "late_games": count_if(col(name) > 0),
            "late_share": F.sum(name) / F.sum("updates"),
        }
        for name in LATENESS_THRESHOLDS_SECONDS
    }
    return per_game.select(explode_labelled_rows("deadline", lateness_metrics))
