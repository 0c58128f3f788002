"""Alerts on sudden drops in a game's rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ludolake.operators.joins import join_lookup
from ludolake.operators.ordering import with_previous, with_range_buckets
from ludolake.operators.picks import last_per_key
from ludolake.operators.records import EDIT_ORDER, get_timestamped_edits
from ludolake.schemas import BOOLEAN, DOUBLE, LONG, TIMESTAMP, build_schema
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize
from ludolake.streaming.feed import Pace, run
from ludolake.streaming.tables import BATCH_COLUMN, AppendTable, UpsertTable

RATING_DROP_THRESHOLD = 0.5

ALERT_EVALUATIONS = build_schema(
    update_no=LONG,
    game_id=LONG,
    updated=TIMESTAMP,
    previous_rating=DOUBLE,
    rating=DOUBLE,
    raised=BOOLEAN,
)


def rating_alerts(updates: DataFrame, lake: Lake, trigger_config: Pace) -> DataFrame:
    """Maintain alerts for edits that lower a game's rating by at least ``RATING_DROP_THRESHOLD``.

    A late-arriving edit becomes the predecessor of a stored edit and may raise, update or retract
    its alert. All rated edits are therefore retained, in a table rather than per-game list state.
    """
    rated_edits = get_timestamped_edits(updates, ["rating"]).filter(col("rating") > 0)
    history = AppendTable(
        lake, "silver", "rating_history", rated_edits.schema, ["game_id"]
    )
    evaluations = UpsertTable(
        lake, "gold", "rating_alerts", ALERT_EVALUATIONS, ["update_no"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df, batch_id)
        new_edits = history.written_by(batch_id)
        affected_edits = materialize(
            _get_affected_edits(history.read(keys_of=new_edits), new_edits)
        )
        bucketed = with_range_buckets(affected_edits, ["game_id", *EDIT_ORDER])
        lagged = with_previous(
            bucketed, "game_id", EDIT_ORDER, ["rating", BATCH_COLUMN]
        )

        previous = col("previous")
        is_alert = previous["rating"] - col("rating") >= RATING_DROP_THRESHOLD
        needs_upsert = when(col(BATCH_COLUMN) == batch_id, is_alert).otherwise(
            previous[BATCH_COLUMN] == batch_id
        )
        evaluated = lagged.withColumns(
            {"previous_rating": previous["rating"], "raised": is_alert}
        )
        evaluations.upsert(evaluated.filter(needs_upsert), batch_id)

    run("rating_alerts", rated_edits, process_batch, lake, trigger_config)
    return evaluations.read().filter("raised").drop("raised")


def _get_affected_edits(history: DataFrame, new_edits: DataFrame) -> DataFrame:
    """Return each game's edits from its earliest new edit onward, plus the preceding edit.

    Edits are deduplicated, keeping the ID of the batch in which each first arrived.
    """
    sort_key = struct(*EDIT_ORDER)
    start_keys = new_edits.groupBy("game_id").agg(F.min(sort_key).alias("start"))
    # All earlier edits of a game share a null key, so deduplication keeps only the latest one.
    dedup_key = when(sort_key >= col("start"), col("update_no"))
    edits = (
        join_lookup(history, start_keys, "game_id")
        .withColumn("slot", dedup_key)
        .drop("start")
    )
    return last_per_key(
        edits, ["game_id", "slot"], [*EDIT_ORDER, -col(BATCH_COLUMN)]
    ).drop("slot")
