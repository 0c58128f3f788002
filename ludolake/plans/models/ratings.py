"""Predict a game's rating from its genres, platforms, era and engagement with ridge regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from ludolake.functions.calendar import era
from ludolake.functions.numbers import positive_or_null
from ludolake.operators.pairs import collect_name_lists
from ludolake.plans.models import training
from ludolake.schemas import GENRE, MAX_RATING, METRICS, PLATFORM
from ludolake.sources.gold import Gold
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize

MODEL = "rating"
REACH = tuple(name for name in METRICS if name != "rating")


def features(gold: Gold) -> DataFrame:
    """Build each game's ``tokens``, log-scaled engagement metrics and ``known_rating``, if any.

    A missing metric is imputed as 0, with an indicator token that lets the model correct for it.
    """
    games = gold.games.groupBy("game_id").agg(
        F.max(positive_or_null("rating")).alias("known_rating"),
        F.min("released").alias("released"),
        *[F.max(positive_or_null(name)).alias(name) for name in REACH],
    )
    tokens = training.tokens(
        genre=col("genres"),
        platform=col("platforms"),
        era=array(era(col("released"))),
        unknown=array(*[when(col(name).isNull(), name) for name in REACH]),
    )
    return games.join(
        collect_name_lists(gold, [GENRE, PLATFORM]), "game_id", "left"
    ).select(
        "game_id",
        "known_rating",
        training.is_held_out().alias("held_out"),
        tokens.alias("tokens"),
        *[log1p(coalesce(name, lit(0))).alias(name) for name in REACH],
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model with an uncapped vocabulary. Every row must have a ``known_rating``."""
    if train_df.isEmpty():
        return training.build_constant_model("prediction", f"double({MAX_RATING / 2})")
    stages = [
        CountVectorizer(
            inputCol="tokens", outputCol="names", binary=True, vocabSize=2**31 - 1
        ),
        VectorAssembler(inputCols=["names", *REACH], outputCol="features"),
        LinearRegression(labelCol="known_rating", regParam=0.005),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Score the output of :func:`features`, clipping ``predicted_rating`` to the rating range."""
    clipped_prediction = greatest(lit(0.0), least("prediction", lit(MAX_RATING)))
    return model.transform(games).select(
        "game_id",
        "known_rating",
        "held_out",
        clipped_prediction.alias("predicted_rating"),
    )


def fit_and_predict(gold: Gold, lake: Lake) -> DataFrame:
    """Train, save and evaluate the model, then return a prediction for every game."""
    games = materialize(features(gold))
    labelled_df = games.dropna(subset=["known_rating"])
    train_df = labelled_df.filter(~col("held_out"))
    model = train(train_df)
    training.save_pipeline(model, lake, MODEL)

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("known_rating")) ** 2))

    training.report_evaluation_metrics(
        predict(model, labelled_df.filter("held_out")),
        lake,
        MODEL,
        rmse=compute_rmse(col("predicted_rating")),
        baseline=compute_rmse(lit(train_df.agg(avg("known_rating")).first()[0])),
    )
    return predict(model, games)


def score(gold: Gold, lake: Lake) -> DataFrame:
    """Predict ratings for a new batch with the saved model."""
    return predict(training.load_pipeline(lake, MODEL), features(gold))
