"""Preview the changes that a new full load would make to the served games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct, when

from ludolake.operators.frames import union_all
from ludolake.operators.joins import join_lookup
from ludolake.operators.picks import first_per_key
from ludolake.operators.records import ingestion_order_columns, get_usable_records
from ludolake.schemas import GOLD_COLUMNS, METRICS
from ludolake.sources.scratch import materialize

# In priority order: a game is assigned the first change type that matches any of its rows.
CHANGE_TYPES = ("same", "metrics", "attributes", "removed", "added")


def compute_refresh_diff(bronze: DataFrame, served_games: DataFrame) -> DataFrame:
    """Return the ``change`` type of every game in the new load or the served table."""
    order_columns = ingestion_order_columns(bronze)
    records = get_usable_records(bronze).select(*GOLD_COLUMNS, *order_columns)
    loaded_games = materialize(
        _build_comparison_structs(
            first_per_key(records, ["game_id"], order_columns), "new_"
        )
    )

    def get_change_code(change_type: str) -> Column:
        return lit(CHANGE_TYPES.index(change_type))

    served_change_code = (
        when(col("new_attributes").isNull(), get_change_code("removed"))
        .when(col("attributes") != col("new_attributes"), get_change_code("attributes"))
        .when(col("metrics") != col("new_metrics"), get_change_code("metrics"))
        .otherwise(get_change_code("same"))
    )
    joined_games = join_lookup(
        _build_comparison_structs(served_games, ""), loaded_games, "game_id", "left"
    )
    candidate_changes = [
        joined_games.select("game_id", served_change_code.alias("verdict")),
        loaded_games.select("game_id", get_change_code("added").alias("verdict")),
    ]
    change = get(lit(list(CHANGE_TYPES)), F.min("verdict"))
    return union_all(candidate_changes).groupBy("game_id").agg(change.alias("change"))


def _build_comparison_structs(games: DataFrame, prefix: str) -> DataFrame:
    """Pack each game's attributes and metrics into two structs for null-safe comparison."""
    return games.select(
        "game_id",
        struct("name", "released", "esrb_name").alias(f"{prefix}attributes"),
        struct(*METRICS).alias(f"{prefix}metrics"),
    )
