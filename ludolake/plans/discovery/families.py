"""Infer each platform's family so that the platform filter can offer a coarser level.

Records list platforms and families separately, with no mapping between them. Each platform is
assigned the family it co-occurs with most often.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

from ludolake.functions.cleaning import name_set
from ludolake.operators.pairs import explode_names_with_rollup
from ludolake.operators.picks import first_per_key
from ludolake.operators.records import get_first_records, parse_lists
from ludolake.schemas import FAMILY, PLATFORM


def infer_platform_families(bronze_df: DataFrame) -> DataFrame:
    """Return each platform's ``family_name`` and the ``share`` of its games that list that family.

    Only each game's first record is used. Ties go to the rarer family, because common families also
    co-occur with unrelated platforms. Platforms with no co-occurring family are omitted.
    """
    dimensions = (PLATFORM, FAMILY)
    games_df = parse_lists(
        get_first_records(bronze_df, [dim.plural for dim in dimensions]), dimensions
    )
    set_counts_df = games_df.groupBy(
        *[sort_array(name_set(dim.plural)).alias(dim.plural) for dim in dimensions]
    ).count()
    cooccurrence_df = (
        explode_names_with_rollup(set_counts_df, *dimensions)
        .groupBy("platform_name", col(FAMILY.name_column).alias("family_name"))
        .agg(F.sum("count").alias("together"))
        .withColumn(
            "family_games", F.max("together").over(Window.partitionBy("family_name"))
        )
        .withColumn(
            "game_count", F.max("together").over(Window.partitionBy("platform_name"))
        )
        .dropna()
    )
    sort_order = [-col("together"), "family_games", "family_name"]
    share = (col("together") / col("game_count")).alias("share")
    best_match_df = first_per_key(cooccurrence_df, ["platform_name"], sort_order)
    return best_match_df.select("platform_name", "family_name", "game_count", share)
