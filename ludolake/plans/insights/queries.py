"""Entry points for the analyses. Each reads its input tables from ``folder``."""

from pyspark.sql import DataFrame, SparkSession

from ludolake.plans.dashboard.selection import NO_FILTERS, Filters, Selection
from ludolake.plans.insights import (
    distributions,
    estimates,
    overlap,
    rankings,
    reception,
    trends,
)
from ludolake.schemas import BRONZE_GAMES
from ludolake.sources.gold import Gold
from ludolake.sources.inputs import read_input, read_input_for_parsing
from ludolake.sources.lake import Lake


def top_games_per_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest-rated games per genre and release year."""
    return rankings.get_top_games_per_genre_year(Gold.served(spark, folder))


def weighted_game_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the catalogue by a weighted rating that discounts games with few votes."""
    return rankings.rank_by_weighted_rating(Gold.served(spark, folder).games)


def top_tags_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common tags per genre."""
    return rankings.get_top_tags_per_genre(
        read_input_for_parsing(spark, folder, BRONZE_GAMES)
    )


def genre_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre's share of releases per year, along with its previous-year share."""
    return trends.compute_genre_share_by_year(Gold.served(spark, folder))


def platform_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the years in which each platform's releases began, peaked and tailed off."""
    return trends.compute_platform_lifecycle(Gold.served(spark, folder))


def library_status_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return library status counts (wishlisted, finished, abandoned, etc.) per genre."""
    return reception.aggregate_status_by_genre(read_input(spark, folder, BRONZE_GAMES))


def critic_player_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap between player and critic percentile ranks for each game scored by both."""
    return reception.compute_critic_player_gap(read_input(spark, folder, BRONZE_GAMES))


def genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Jaccard index and lift for each pair of co-occurring genres."""
    return overlap.compute_genre_affinity(Gold.served(spark, folder))


def store_exclusives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's coverage, exclusive game count and the store it overlaps with most."""
    return overlap.summarize_store_exclusives(Gold.served(spark, folder))


def platform_coverage_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Order platforms by greedy set cover: each adds the most games not yet covered."""
    return overlap.build_platform_coverage_plan(Gold.served(spark, folder))


def frequent_platform_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the platform combinations that at least 1% of games are released on."""
    return overlap.find_frequent_platform_sets(Gold.served(spark, folder))


def rating_playtime_density(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Bin the rating vs. playtime scatter plot into a 2D histogram, for very large catalogues."""
    return distributions.build_density_grid(
        Selection(Gold.served(spark, folder), filters)
    )


def scatter_sample(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return a deterministic sample of 500 rating vs. playtime points per age rating."""
    return distributions.scatter_sample(Selection(Gold.served(spark, folder), filters))


def rating_playtime_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pearson and Spearman correlations of rating and playtime per genre."""
    return distributions.compute_correlation_by_genre(Gold.served(spark, folder))


def metric_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each metric's distribution to help decide whether to show its mean or median."""
    return distributions.summarize_metric_distributions(
        Gold.served(spark, folder).games
    )


def playtime_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return games whose playtime is an outlier for their genre and would distort the charts."""
    return distributions.playtime_outliers(Gold.served(spark, folder))


def approx_genre_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the headline KPIs for every genre in a single pass."""
    return estimates.compute_genre_kpis(Gold.served(spark, folder))


def approx_rollup_counts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write a sketch per genre, platform and year, then roll the sketches up into game counts."""
    table = Lake.at(spark, root).table("gold", estimates.GAME_SKETCHES_TABLE)
    table.write(estimates.build_game_sketches(Gold.served(spark, folder)))
    return estimates.roll_up_sketches(table.read())


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of rating, playtime and library additions per platform."""
    return estimates.estimate_metric_quantiles(Gold.served(spark, folder))


def approx_frequent_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags common enough to offer as filters, without counting the long tail."""
    return estimates.find_frequent_tags(
        read_input_for_parsing(spark, folder, BRONZE_GAMES)
    )
