"""Measure the distribution drift that a new full load would cause in the dashboard's charts.

A load can pass row-level validation and still be wrong in aggregate, for example when a crawl
misses a platform.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, when

from ludolake.functions.calendar import year_label
from ludolake.functions.numbers import positive_or_null, rating_bucket
from ludolake.operators.frames import explode_labelled_rows, union_all
from ludolake.operators.pairs import MEMBER_KEY, union_member_pairs
from ludolake.operators.picks import first_per_key
from ludolake.operators.records import (
    explode_all_members,
    ingestion_order_columns,
    get_usable_records,
)
from ludolake.schemas import LIST_COLUMNS, MAX_RATING
from ludolake.sources.gold import Gold
from ludolake.sources.scratch import materialize

# Additive smoothing for bucket counts, so that drift stays finite when one side's bucket is empty.
SMOOTHING = 0.5


def compute_load_drift(bronze: DataFrame, served: Gold) -> DataFrame:
    """Return each bucket's row counts in the served tables and the new load, and its drift.

    Buckets cover genres, platforms, stores, years, age ratings and ratings. ``dimension_drift``
    sums ``drift`` over a dimension's buckets to give the population stability index (PSI). A value
    above 0.1 usually warrants investigation. Ratings above 5 go in a separate 'off scale' bucket.
    """
    order_columns = ingestion_order_columns(bronze)
    projected = bronze.select(
        "id", "released", "esrb_rating", "rating", *LIST_COLUMNS, *order_columns
    )
    records = materialize(get_usable_records(projected))
    games = first_per_key(records.drop(*LIST_COLUMNS), ["game_id"], order_columns)
    pairs = explode_all_members(records, "game_id").distinct()
    bucket_dfs = [
        _build_bucket_rows(served.games, union_member_pairs(served)).withColumn(
            "is_new", lit(False)
        ),
        _build_bucket_rows(games, pairs).withColumn("is_new", lit(True)),
    ]
    count_exprs = [
        count_if(~col("is_new")).alias("served"),
        count_if("is_new").alias("loaded"),
    ]
    dimension_window = Window.partitionBy("dimension")

    def compute_share(column_name: str) -> Column:
        return (col(column_name) + SMOOTHING) / F.sum(
            col(column_name) + SMOOTHING
        ).over(dimension_window)

    drift = (compute_share("loaded") - compute_share("served")) * log(
        compute_share("loaded") / compute_share("served")
    )
    buckets = (
        union_all(bucket_dfs)
        .groupBy(*MEMBER_KEY)
        .agg(*count_exprs)
        .withColumn("drift", drift)
    )
    return buckets.withColumn("dimension_drift", F.sum("drift").over(dimension_window))


def _build_bucket_rows(games: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row for each bucket that a game row or game-member pair falls into."""
    bucket_label = rating_bucket(positive_or_null("rating")).cast("string")
    rating_label = when(col("rating") > MAX_RATING, "off scale").otherwise(bucket_label)
    columns_by_dimension = {
        "year": {"member_name": year_label(col("released"), undated="undated")},
        "esrb": {"member_name": col("esrb_name")},
        "rating": {"member_name": coalesce(rating_label, lit("unrated"))},
    }
    return games.select(explode_labelled_rows("dimension", columns_by_dimension)).union(
        pairs.select(*MEMBER_KEY)
    )
