"""Run the four jobs of a full load in order, resuming where a previous run stopped."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ludolake.plans.medallion import bronze, export, gold, silver
from ludolake.schemas import BRONZE_GAMES, GOLD, LANDED_BRONZE, SILVER
from ludolake.sources.gold import Gold, serving_table
from ludolake.sources.lake import Lake
from ludolake.sources.tables import Manifest, SwapTable, Table, get_common_input_version

log = logging.getLogger(__name__)


def run_full_refresh(
    responses: DataFrame, input_version: str, lake: Lake, serving_dir: str
) -> list[Manifest]:
    """Run the bronze, silver, gold and export jobs and return every table's manifest.

    ``input_version`` identifies the responses and is recorded with every completed table. A job is
    skipped if all its tables already have that version. An error in one job stops the later ones.
    """
    spark = lake.spark

    def run_if_stale(
        tables: Sequence[Table | SwapTable], job: Callable[[], list[Manifest]]
    ):
        if get_common_input_version(tables) != input_version:
            return job()
        manifests = [table.manifest() for table in tables]
        for manifest in manifests:
            log.info(
                "kept %s: %d rows, %d bytes",
                manifest.table,
                manifest.rows,
                manifest.size_bytes,
            )
        return manifests

    bronze_table = lake.table("bronze", BRONZE_GAMES)
    return [
        *run_if_stale(
            [lake.table("bronze", name) for name in bronze.TABLES],
            lambda: bronze.land(responses, lake, input_version),
        ),
        *run_if_stale(
            [lake.table("silver", name) for name in SILVER],
            lambda: silver.build_silver(
                bronze_table.read(LANDED_BRONZE), lake, stamp=input_version
            ),
        ),
        *run_if_stale(
            [lake.table("gold", name) for name in GOLD],
            lambda: gold.build_gold(lake, input_version),
        ),
        *run_if_stale(
            [serving_table(spark, serving_dir, name) for name in GOLD],
            lambda: export.export(
                spark, Gold.in_lake(lake), serving_dir, input_version
            ),
        ),
    ]
