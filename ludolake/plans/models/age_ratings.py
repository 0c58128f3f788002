"""Predict a game's age rating from its genres and tags with multinomial logistic regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, mode

from ludolake.functions.cleaning import (
    DEFAULT_AGE_RATING,
    raw_age_rating,
    age_rating_or_null,
)
from ludolake.operators.picks import first_per_key
from ludolake.operators.records import ingestion_order_columns, parse_lists
from ludolake.plans.models import training
from ludolake.schemas import GENRE, TAG
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize

MODEL = "age_rating"

# Number of hash buckets. Feature hashing uses every genre and tag with a fixed model size.
FEATURES = 2**16

# L2 regularisation strength, expressed as a number of games. It is fixed so that the evidence for
# a rare tag carries the same weight regardless of catalogue size.
PRIOR_GAMES = 4


def features(bronze: DataFrame) -> DataFrame:
    """Build ``tokens`` and the label ``known_name``, if any, from each game's first record."""
    order_columns = ingestion_order_columns(bronze)
    age_rating = raw_age_rating(col("esrb_rating")).alias("esrb_name")
    records = parse_lists(
        bronze.select("id", "genres", "tags", age_rating, *order_columns), [GENRE, TAG]
    )
    games = first_per_key(records, ["id"], order_columns).withColumnRenamed(
        "id", "game_id"
    )
    return games.select(
        "game_id",
        age_rating_or_null(col("esrb_name")).alias("known_name"),
        training.is_held_out().alias("held_out"),
        training.tokens(genre=col("genres"), tag=col("tags")).alias("tokens"),
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model. Every training row must have a non-null ``known_name``."""
    row_count = train_df.count()
    if not row_count:
        return training.build_constant_model(
            "predicted_name", f"'{DEFAULT_AGE_RATING}'"
        )
    indexer = StringIndexer(inputCol="known_name", outputCol="label").fit(train_df)
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True
        ),
        LogisticRegression(
            family="multinomial",
            regParam=PRIOR_GAMES / row_count,
            standardization=False,
            maxIter=30,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_name", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def predict(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Score the output of :func:`features`, replacing ``tokens`` with ``predicted_name``."""
    return model.transform(games).select(
        "game_id", "known_name", "held_out", "predicted_name"
    )


def fit_and_predict(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Train, save and evaluate the model, then return a prediction for every game."""
    games = materialize(features(bronze))
    labelled_df = games.dropna(subset=["known_name"])
    train_df = labelled_df.filter(~col("held_out"))
    training.save_pipeline(train(train_df), lake, MODEL)
    # Reload the model: a freshly fitted one references the session, which cannot be sent to tasks.
    model = training.load_pipeline(lake, MODEL)

    majority_class = train_df.agg(mode("known_name", True)).first()[0]
    training.report_evaluation_metrics(
        predict(model, labelled_df.filter("held_out")),
        lake,
        MODEL,
        accuracy=training.hit_rate(col("known_name") == col("predicted_name")),
        baseline=training.hit_rate(col("known_name") == majority_class),
    )
    return predict(model, games)


def score(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Predict age ratings for a new batch with the saved model."""
    return predict(training.load_pipeline(lake, MODEL), features(bronze))
