"""Shared model utilities: holdout split, token features, persistence and evaluation."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    transform,
    try_divide,
)

from ludolake.sources import files
from ludolake.sources.lake import Lake
from ludolake.sources.tables import Table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a game is in the holdout set. The split uses only the id, so it is stable."""
    return col("game_id") % HOLDOUT_MODULUS == 0


def tokens(**arrays: Column) -> Column:
    """Combine arrays into ``keyword:value`` tokens, plus a constant token shared by all games."""

    def add_prefix(prefix: str, names: Column) -> Column:
        return transform(
            coalesce(names, array()), lambda n: concat(lit(f"{prefix}:"), n)
        )

    return array_compact(
        concat(lit(["game"]), *[add_prefix(*item) for item in arrays.items()])
    )


def build_constant_model(column: str, value_sql: str) -> PipelineModel:
    """Build a model that predicts a constant, as a fallback for an empty training set."""
    statement = f"SELECT *, {value_sql} AS {column} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def save_pipeline(model: PipelineModel, lake: Lake, model_name: str) -> None:
    model.write().overwrite().save(files.join(lake.model_path(model_name), "pipeline"))


def load_pipeline(lake: Lake, model_name: str) -> PipelineModel:
    return PipelineModel.load(files.join(lake.model_path(model_name), "pipeline"))


def get_model_table(lake: Lake, model_name: str, table_name: str) -> Table:
    """Return a table stored in the model's directory."""
    return Table(
        lake.spark,
        f"{model_name}/{table_name}",
        files.join(lake.model_path(model_name), table_name),
    )


def report_evaluation_metrics(
    holdout_df: DataFrame, lake: Lake, model_name: str, **metrics: Column
) -> None:
    """Compute the metrics on the holdout set, store them with the model and log them."""
    table = get_model_table(lake, model_name, "quality")
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    table.write(holdout_df.agg(count("*").alias("held_out_cases"), *metric_columns))
    log.info("quality of %s: %s", model_name, table.read().first().asDict())


def hit_rate(is_hit: Column) -> Column:
    """Return an aggregate expression for the fraction of rows where ``is_hit`` is true."""
    return try_divide(count_if(is_hit), count("*"))
