"""Data quality query entry points, each reading its input tables from ``folder``."""

from pyspark.sql import DataFrame, SparkSession
from ludolake.plans.quality import (
    columns,
    dependencies,
    integrity,
    losses,
    records,
    source,
    spellings,
)
from ludolake.schemas import BRONZE_GAMES, SILVER, SILVER_GAMES, SILVER_METRICS
from ludolake.sources.gold import Gold
from ludolake.sources.inputs import (
    read_with_inferred_schema,
    read_input,
    read_known_keys,
    read_input_for_parsing,
)
from ludolake.sources.lake import Lake


def crawl_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each crawl's retry counts, outcome and stop page, from which it can be resumed."""
    return source.audit_crawls(read_input_for_parsing(spark, folder, "api_responses"))


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each crawl's ingested, missing and duplicate games against the API-reported total."""
    return source.compute_crawl_coverage(
        read_input_for_parsing(spark, folder, "api_responses")
    )


def retry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report success counts and backoff compliance by attempt number."""
    return source.audit_retries(read_input(spark, folder, "api_responses"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source records by counting those a full load keeps and those each step drops."""
    return losses.reconcile_record_counts(
        read_input_for_parsing(spark, folder, "api_responses")
    )


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the updates and games that each lateness threshold would drop from the update feed."""
    return losses.measure_feed_lateness(read_input(spark, folder, "bronze_updates"))


def api_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by profiling API fields and JSON types and flagging fields not in bronze."""
    bronze_columns = read_with_inferred_schema(spark, folder, BRONZE_GAMES).columns
    return source.profile_api_fields(
        read_input_for_parsing(spark, folder, "api_responses"), bronze_columns
    )


def prune_bronze_columns(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write bronze without its all-null and unused columns, and return each column's status."""
    return columns.prune_columns(
        read_with_inferred_schema(spark, folder, BRONZE_GAMES), Lake.at(spark, root)
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, blanks, lengths and distinct values of every bronze column."""
    return columns.profile(read_with_inferred_schema(spark, folder, BRONZE_GAMES))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bronze rows and games affected by each cleaning rule."""
    return records.audit_cleaning_rules(
        read_input_for_parsing(spark, folder, BRONZE_GAMES)
    )


def quarantine_unusable_records(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine the records that silver would silently drop, and return the reason for each."""
    quarantined = records.quarantine(
        read_input_for_parsing(spark, folder, BRONZE_GAMES), Lake.at(spark, root)
    )
    return quarantined.select(
        "record_no", "id", *records.LIST_STATE_COLUMNS, "game_lost"
    )


def conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find games ingested more than once and report whether their records conflict."""
    return records.find_conflicting_versions(read_input(spark, folder, BRONZE_GAMES))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map variant spellings of genres, platforms and stores to their most common spelling."""
    return spellings.find_name_variants(
        read_input_for_parsing(spark, folder, BRONZE_GAMES)
    )


def served_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run twelve uniqueness, range, referential integrity and known-name checks on served tables."""
    return integrity.check_integrity(
        Gold.served(spark, folder), read_known_keys(spark, folder)
    )
