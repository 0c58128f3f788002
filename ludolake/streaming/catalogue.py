"""Streaming jobs that keep the game catalogue up to date from refetched records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from ludolake.operators.frames import union_all
from ludolake.operators.pairs import MEMBER_KEY
from ludolake.operators.records import (
    EDIT_ORDER,
    explode_all_members,
    clean_values,
    get_latest_edits,
    get_usable_records,
    with_usable_flag,
)
from ludolake.schemas import (
    GOLD_COLUMNS,
    LIST_COLUMNS,
    LONG,
    STRING,
    UPDATES,
    build_schema,
)
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize
from ludolake.streaming.feed import Pace, cached, run
from ludolake.streaming.tables import BATCH_COLUMN, AppendTable, UpsertTable

MEMBER_COUNTS = build_schema(dimension=STRING, member_name=STRING, game_count=LONG)


def clean_updates(updates: DataFrame, lake: Lake, trigger_config: Pace) -> DataFrame:
    """Deduplicate updates, append cleaned rows to silver and quarantine unusable rows unchanged."""
    deduplicated = updates.dropDuplicates(["update_no"]).withColumn(
        "rejected", struct("*")
    )
    rejected = col("rejected")
    raw_if_unusable = when(~col("usable"), rejected)
    validated = clean_values(
        with_usable_flag(deduplicated)
        .withColumn("rejected", raw_if_unusable)
        .drop("usable")
    )
    clean_table = AppendTable(
        lake, "silver", "clean_updates", validated.drop("rejected").schema
    )
    quarantine = AppendTable(lake, "bronze", "updates_quarantine", UPDATES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            clean_table.append(cached_df.filter(rejected.isNull()), batch_id)
            quarantine.append(
                cached_df.filter(rejected.isNotNull()).select("rejected.*"), batch_id
            )

    run("clean_updates", validated, process_batch, lake, trigger_config)
    return clean_table.read().drop(BATCH_COLUMN)


def latest_games(updates: DataFrame, lake: Lake, trigger_config: Pace) -> DataFrame:
    """Upsert each game's latest usable edit, using the gold schema.

    The table resolves conflicts by edit order, so a batch needs neither state nor a lookup.
    """
    edits = get_usable_records(updates).select(*GOLD_COLUMNS, *EDIT_ORDER)
    games = _latest_games_table(lake, "gold", "live_games", edits.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        games.upsert(get_latest_edits(batch_df, GOLD_COLUMNS), batch_id)

    run("latest_games", edits, process_batch, lake, trigger_config)
    return games.read()


def member_counts(updates: DataFrame, lake: Lake, trigger_config: Pace) -> DataFrame:
    """Maintain game counts per genre, platform and store from each game's latest usable edit.

    Each batch decrements the counts of its games' previous members and increments the current ones.
    """
    edits = get_usable_records(updates).select("game_id", *LIST_COLUMNS, *EDIT_ORDER)
    game_lists = _latest_games_table(lake, "silver", "live_game_lists", edits.schema)
    counts = UpsertTable(lake, "gold", "live_member_counts", MEMBER_COUNTS, MEMBER_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        game_lists.upsert(get_latest_edits(batch_df, LIST_COLUMNS), batch_id)
        incoming_lists = game_lists.written_by(batch_id)
        previous_lists = materialize(
            game_lists.read(before=batch_id, keys_of=incoming_lists)
        )
        current_lists = get_latest_edits(
            previous_lists.unionByName(incoming_lists), LIST_COLUMNS
        )
        counts_and_deltas = [
            counts.read(before=batch_id),
            explode_all_members(previous_lists).withColumn("game_count", lit(-1)),
            explode_all_members(current_lists).withColumn("game_count", lit(1)),
        ]
        totals = (
            union_all(counts_and_deltas)
            .groupBy(*MEMBER_KEY)
            .agg(F.sum("game_count").alias("game_count"))
        )
        counts.upsert(totals, batch_id)

    run("member_counts", edits, process_batch, lake, trigger_config)
    return counts.read().filter(col("game_count") > 0)


def _latest_games_table(
    lake: Lake, layer: str, name: str, schema: StructType
) -> UpsertTable:
    return UpsertTable(lake, layer, name, schema, keys=["game_id"], order=EDIT_ORDER)
