"""Discovery job entry points, which read the bronze table in ``folder``."""

from pyspark.sql import DataFrame, SparkSession

from ludolake.plans.discovery import families, listings, related, themes
from ludolake.schemas import BRONZE_GAMES
from ludolake.sources.inputs import read_input, read_input_for_parsing


def duplicate_listing_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster different ids that refer to the same game, which deduplication by id would miss."""
    return listings.find_duplicate_clusters(read_input(spark, folder, BRONZE_GAMES))


def franchise_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Group sequels, editions and remakes into franchises, by title and shared genres or tags."""
    return listings.assign_franchises(
        read_input_for_parsing(spark, folder, BRONZE_GAMES)
    )


def similar_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five more-like-this recommendations per game, based on near-identical tag sets."""
    return related.similar_games(read_input_for_parsing(spark, folder, BRONZE_GAMES))


def related_games_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Score games by personalized PageRank over shared tags, seeded with the most widely owned games."""
    return related.compute_personalized_pagerank(
        read_input_for_parsing(spark, folder, BRONZE_GAMES)
    )


def tag_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster co-occurring tags into themes that can be used as a filter."""
    return themes.detect_tag_themes(read_input_for_parsing(spark, folder, BRONZE_GAMES))


def platform_families(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each platform's family from the families listed on its games."""
    return families.infer_platform_families(read_input(spark, folder, BRONZE_GAMES))
