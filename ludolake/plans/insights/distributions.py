"""Distribution statistics for ratings, playtimes and other metrics.

Rows are first aggregated to counts per distinct value. Exact quantiles, ranks and moments are then
computed from those counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from ludolake.functions.numbers import (
    positive_or_null,
    power_of_two_floor,
    rating_bucket,
)
from ludolake.operators.frames import union_all
from ludolake.operators.joins import join_lookup
from ludolake.operators.picks import top_n_per_group
from ludolake.operators.quantiles import Histogram
from ludolake.plans.dashboard.charts import is_scatter_point
from ludolake.plans.dashboard.selection import Selection
from ludolake.schemas import GENRE, METRICS
from ludolake.sources.gold import Gold
from ludolake.sources.scratch import materialize

POINTS_PER_AGE_RATING = 500

# A playtime is an outlier if it is over this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = 3


def build_density_grid(selection: Selection) -> DataFrame:
    """Compute point counts and shares per age rating, rating bucket and log2 playtime bucket."""
    cell_columns = [
        col("esrb_name"),
        rating_bucket(positive_or_null("rating")).alias("rating_bucket"),
        power_of_two_floor(positive_or_null("playtime")).alias("playtime_from"),
    ]
    counts = (
        selection.versions(*cell_columns)
        .dropna()
        .groupBy("esrb_name", "rating_bucket", "playtime_from")
        .agg(F.sum("copies").alias("point_count"))
    )
    series_total = F.sum("point_count").over(Window.partitionBy("esrb_name"))
    return counts.withColumn("share", col("point_count") / series_total)


def scatter_sample(
    selection: Selection, sample_size: int = POINTS_PER_AGE_RATING
) -> DataFrame:
    """Sample up to ``sample_size`` distinct points per age rating, each with a sampling ``weight``.

    The points with the smallest hashes are selected, so the sample does not depend on row order.
    """
    point_columns = ["esrb_name", "game_id", "rating", "playtime"]
    points = (
        selection.rows().filter(is_scatter_point()).select(*point_columns).distinct()
    )
    sample = top_n_per_group(
        points,
        ["esrb_name"],
        [xxhash64(*point_columns), *map(col, point_columns)],
        sample_size,
    )
    weight = (col("count") / least("count", lit(sample_size))).alias("weight")
    return sample.join(points.groupBy("esrb_name").count(), "esrb_name").select(
        *point_columns, weight
    )


def compute_correlation_by_genre(gold: Gold) -> DataFrame:
    """Correlate rating and playtime by genre (Pearson and Spearman); null if either is constant."""
    points = materialize(
        _join_genres(gold.games.filter(is_scatter_point()), gold)
        .groupBy("genre_name", "rating", "playtime")
        .agg(count("*").alias("weight"))
    )
    genre_stats = points.groupBy("genre_name").agg(
        F.sum("weight").alias("point_count"),
        _weighted_mean(col("rating")).alias("mean_rating"),
        _weighted_mean(col("playtime")).alias("mean_playtime"),
    )
    ranked = join_lookup(points, materialize(genre_stats), "genre_name")
    for metric in ("rating", "playtime"):
        ranked = ranked.join(
            _compute_average_ranks(points, metric), ["genre_name", metric]
        )

    def compute_correlation(x: Column, y: Column) -> Column:
        """Return an aggregate expression for the weighted correlation of two centred columns."""
        std_dev_product = sqrt(_weighted_mean(x * x) * _weighted_mean(y * y))
        both_have_variance = _has_variance("rating") & _has_variance("playtime")
        return when(
            both_have_variance, try_divide(_weighted_mean(x * y), std_dev_product)
        )

    centred_values = [
        col(metric) - col(f"mean_{metric}") for metric in ("rating", "playtime")
    ]
    mean_rank = (col("point_count") + 1) / 2
    centred_ranks = [
        col(f"{metric}_rank") - mean_rank for metric in ("rating", "playtime")
    ]
    return ranked.groupBy("genre_name", "point_count").agg(
        compute_correlation(*centred_values).alias("pearson"),
        compute_correlation(*centred_ranks).alias("spearman"),
    )


def summarize_metric_distributions(games: DataFrame) -> DataFrame:
    """Compute each metric's count, mean, quantiles, standard deviation and skewness.

    Non-positive values are treated as missing.
    """
    positive_metrics = games.select(
        *[positive_or_null(name).cast("double").alias(name) for name in METRICS]
    )
    values = positive_metrics.unpivot([], list(METRICS), "metric", "number")
    histogram = Histogram.of(values.dropna(), ["metric"], "number", lit(1))
    counts = histogram.counts

    means = counts.groupBy("metric").agg(_weighted_mean(col("value")).alias("mean"))
    deviation = col("value") - col("mean")
    variance = _weighted_mean(deviation**2)
    third_moment = _weighted_mean(deviation**3)
    moments = (
        counts.join(broadcast(means), "metric")
        .groupBy("metric", "mean")
        .agg(
            F.sum("weight").alias("value_count"),
            when(_has_variance("value"), sqrt(variance))
            .otherwise(0.0)
            .alias("std_dev"),
            when(
                _has_variance("value"), try_divide(third_moment, variance**1.5)
            ).alias("skewness"),
        )
    )
    quantiles = histogram.quantiles({"median": 0.5, "p90": 0.9, "p99": 0.99})
    all_metrics = games.sparkSession.tvf.explode(lit(list(METRICS))).toDF("metric")
    stat_columns = (
        "value_count",
        "mean",
        "median",
        "p90",
        "p99",
        "std_dev",
        "skewness",
    )
    return (
        union_all([moments, quantiles, all_metrics.withColumn("value_count", lit(0))])
        .groupBy("metric")
        .agg(*[F.max(name).alias(name) for name in stat_columns])
    )


def playtime_outliers(gold: Gold) -> DataFrame:
    """Return playtimes above their genre's upper Tukey ``fence``.

    A game can be an outlier in some of its genres but not in others.
    """
    played_games = gold.games.filter(col("playtime") > 0)
    histogram = Histogram.of(
        _join_genres(played_games, gold), ["genre_name"], "playtime", lit(1)
    )
    quartiles = histogram.quantiles({"q1": 0.25, "q3": 0.75})
    upper_fence = col("q3") + IQR_MULTIPLIER * (col("q3") - col("q1"))
    genre_fences = materialize(
        quartiles.select("genre_name", upper_fence.alias("fence"))
    )

    candidates = played_games.filter(
        col("playtime") > genre_fences.agg(F.min("fence")).scalar()
    )
    return (
        _join_genres(candidates, gold)
        .join(genre_fences, "genre_name")
        .filter(col("playtime") > col("fence"))
        .select("genre_name", "game_id", "playtime", "fence")
        .distinct()
    )


def _join_genres(df: DataFrame, gold: Gold) -> DataFrame:
    return join_lookup(df, gold.pairs(GENRE).distinct(), "game_id")


def _weighted_mean(value: Column) -> Column:
    return F.sum(value.cast("double") * col("weight")) / F.sum("weight")


def _has_variance(column_name: str) -> Column:
    return F.min(column_name) < F.max(column_name)


def _compute_average_ranks(points: DataFrame, metric: str) -> DataFrame:
    """Rank a metric's values within each genre, assigning the average rank to ties."""
    ranked = Histogram.of(points, ["genre_name"], metric).ranked()
    rank = col("running_total") - (col("weight") - 1) / 2
    return ranked.select(
        "genre_name", col("value").alias(metric), rank.alias(f"{metric}_rank")
    )
