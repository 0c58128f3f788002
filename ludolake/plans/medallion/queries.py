"""Entry points for the full load.

``folder`` holds the input tables. ``root`` is the output storage root; if omitted, a new lake is
created in the cluster's shared folder. Results are read back from the written tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import schemas
from ludolake.plans.medallion import bronze, refresh
from ludolake.schemas import BRONZE_GAMES, TAG
from ludolake.sources.gold import Gold
from ludolake.sources.inputs import (
    input_fingerprint,
    read_validated_input,
    read_input_for_parsing,
)
from ludolake.sources.lake import Lake


def ingest_pages_to_bronze(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest each crawl's logged pages, up to its first empty page, into the bronze table."""
    lake = Lake.at(spark, root)
    bronze.land(read_validated_input(spark, folder, "api_responses"), lake)
    bronze_games = lake.table("bronze", BRONZE_GAMES).read(schemas.LANDED_BRONZE)
    return bronze_games.drop(*schemas.UNUSED_FIELDS)


def land_unknown_fields(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the logged pages into bronze and return the fields that are not in the schema."""
    lake = Lake.at(spark, root)
    bronze.land(read_validated_input(spark, folder, "api_responses"), lake)
    return bronze.extract_unknown_fields(lake.table("bronze", BRONZE_GAMES).read())


def _read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_validated_input(
        spark, folder, BRONZE_GAMES, optional=schemas.UNUSED_FIELDS
    )
