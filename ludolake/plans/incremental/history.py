"""Build change history from game edits. Edits without a timestamp are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from ludolake.functions.calendar import utc_month, utc_week
from ludolake.operators.ordering import with_next, with_previous, with_running_totals
from ludolake.operators.picks import last_per_key, top_n_per_group
from ludolake.operators.records import (
    EDIT_ORDER,
    deduplicate_and_bucket_edits,
    get_timestamped_edits,
)
from ludolake.schemas import METRICS
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize

HISTORY_TABLE = "silver_dim_games_history"
SNAPSHOT_TABLE = "silver_fact_game_metrics_monthly"

TRACKED_COLUMNS = ("name", "released", "tba", "esrb_name")
TRENDING_GAMES_PER_WEEK = 10


def build_attribute_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table: one validity period per version of a game's tracked attributes."""
    edits = deduplicate_and_bucket_edits(
        get_timestamped_edits(updates, ["name", "released", "tba", "esrb_rating"])
    )
    edits_with_previous = with_previous(edits, "game_id", EDIT_ORDER, TRACKED_COLUMNS)
    changes = edits_with_previous.filter(
        ~col("previous").eqNullSafe(struct(*TRACKED_COLUMNS))
    )
    versions = materialize(changes.drop("previous"))
    numbered_versions = with_running_totals(versions, lit(1), EDIT_ORDER, ["game_id"])
    return with_next(numbered_versions, "game_id", EDIT_ORDER, ["updated"]).select(
        "game_id",
        col("running_total").alias("version_no"),
        *TRACKED_COLUMNS,
        col("updated").alias("valid_from"),
        col("next.updated").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def find_release_date_changes(updates: DataFrame) -> DataFrame:
    """Return rescheduled games with their first and last release date and changes per direction.

    Edits without a valid release date are ignored rather than treated as a change.
    """
    dated_edits = deduplicate_and_bucket_edits(
        get_timestamped_edits(updates, ["released"]).dropna(subset=["released"])
    )
    shift_days = datediff("released", "previous.released")
    return (
        with_previous(dated_edits, "game_id", EDIT_ORDER, ["released"])
        .filter(shift_days != 0)
        .groupBy("game_id")
        .agg(
            min_by("previous.released", struct(*EDIT_ORDER)).alias("first_date"),
            max_by("released", struct(*EDIT_ORDER)).alias("last_date"),
            count_if(shift_days > 0).alias("postponed"),
            count_if(shift_days < 0).alias("brought_forward"),
            F.sum(shift_days).alias("slip_days"),
        )
    )


def write_month_end_snapshots(updates: DataFrame, lake: Lake) -> DataFrame:
    """Write and return month-end snapshots of each game's metrics for every month with an edit.

    Metrics are forward-filled through months in which the game itself was not edited. Only the
    partitions for months present in ``updates`` are overwritten.
    """
    edits = get_timestamped_edits(updates, METRICS).withColumn(
        "month", utc_month(col("updated"))
    )
    months = lit(edits.agg(collect_set("month")).first()[0]).cast("array<date>")
    latest_metrics = max_by(struct(*METRICS), struct(*EDIT_ORDER))
    next_month = lead("month").over(Window.partitionBy("game_id").orderBy("month"))
    monthly_metrics = (
        edits.distinct()
        .groupBy("game_id", "month")
        .agg(latest_metrics.alias("closing"), count("*").alias("edits"))
        .withColumn("until", coalesce(next_month, date_add(array_max(months), 1)))
    )
    effective_months = F.filter(
        months, lambda month: (col("month") <= month) & (month < col("until"))
    )
    update_count = when(col("month_start") == col("month"), col("edits")).otherwise(0)
    snapshots = monthly_metrics.withColumn(
        "month_start", explode(effective_months)
    ).select("game_id", "month_start", "closing.*", update_count.alias("update_count"))

    path = lake.path("silver", SNAPSHOT_TABLE)
    writer = snapshots.write.partitionBy("month_start").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
    stored = lake.spark.read.schema(snapshots.schema).parquet(path)
    return stored.filter(array_contains(months, col("month_start"))).select(
        *snapshots.columns
    )


def rank_weekly_trending_games(updates: DataFrame) -> DataFrame:
    """Rank each week's top games by growth in library additions since their last edited week."""
    edits = get_timestamped_edits(updates, ["added"]).dropna(subset=["added"])
    edits_with_week = edits.withColumn("week_start", utc_week(col("updated")))
    latest_per_week = last_per_key(
        edits_with_week, ["game_id", "week_start"], EDIT_ORDER
    )
    previous_added = lag("added").over(
        Window.partitionBy("game_id").orderBy("week_start")
    )
    # Clamp gains that overflow to the maximum bigint value.
    gain = coalesce(
        try_subtract("added", previous_added),
        when(col("added") > previous_added, 2**63 - 1),
    )
    gains = latest_per_week.withColumn("gain", gain).filter(col("gain") > 0)
    top_games = top_n_per_group(
        gains, ["week_start"], [desc("gain"), asc("game_id")], TRENDING_GAMES_PER_WEEK
    )
    closing_added = col("added").alias("closing_added")
    return top_games.select("week_start", "place", "game_id", closing_added, "gain")
