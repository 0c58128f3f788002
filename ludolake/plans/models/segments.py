"""Segment games by rating, playtime and popularity with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, log, stddev_pop

from ludolake.functions.numbers import positive_or_null
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize

NUM_SEGMENTS = 6
FEATURE_COLUMNS = ("rating", "playtime", "ratings_count", "added")
SEGMENT_TABLE = "game_segments"


def segment_games(
    games: DataFrame, lake: Lake, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a 1-based ``segment`` to each game that has all four features.

    Each segment's size and centroid, in the original units, are written to the gold layer.
    """
    max_features = [
        F.max(positive_or_null(name)).alias(name) for name in FEATURE_COLUMNS
    ]
    complete_rows = materialize(games.groupBy("game_id").agg(*max_features).dropna())
    if complete_rows.isEmpty():
        segmented = complete_rows.withColumn("segment", lit(1))
    else:
        features_df = complete_rows.withColumn(
            "features", _standardise_features(complete_rows)
        )
        model = KMeans(k=num_segments, seed=1, maxIter=25, tol=0.01).fit(features_df)
        segment = (col("prediction") + 1).alias("segment")
        segmented = model.transform(features_df).select(
            "game_id", *FEATURE_COLUMNS, segment
        )

    centroids = segmented.groupBy("segment").agg(
        count("*").alias("game_count"),
        avg("rating").alias("rating"),
        *[
            exp(avg(_transform_feature(name))).alias(name)
            for name in FEATURE_COLUMNS[1:]
        ],
    )
    lake.table("gold", SEGMENT_TABLE).write(centroids)
    return segmented


def _transform_feature(name: str) -> Column:
    """Log-transform counts and playtime, since they span several orders of magnitude."""
    return col(name) if name == "rating" else log(name)


def _standardise_features(games: DataFrame) -> Column:
    """Build a vector with each feature scaled to zero mean and unit variance over ``games``."""
    features = [_transform_feature(name) for name in FEATURE_COLUMNS]
    stats = games.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return array_to_vector(array(*scaled))
