"""Detect anomalous edits that may indicate vote manipulation or source errors.

Each edit is compared with the previous edit of the same game. Baselines are fitted on all edits,
separately for each popularity band, since one vote affects a little-known game more than a popular
one. The baselines use quantiles so that they are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    log10,
    percentile_approx,
    sqrt,
    struct,
    unix_micros,
    when,
)

from ludolake.functions.calendar import MICROS_PER_DAY
from ludolake.operators.ordering import with_previous
from ludolake.operators.records import (
    EDIT_ORDER,
    deduplicate_and_bucket_edits,
    get_timestamped_edits,
)
from ludolake.plans.models import training
from ludolake.schemas import METRICS
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize

MODEL = "normal_changes"

# An edit is suspicious if a change deviates from the median by at least this many spreads.
ANOMALY_THRESHOLD = 6.0
MIN_SPREAD = 0.02

# Additive smoothing for count growth, so that going from 1 to 2 is not treated as doubling.
SMALL_COUNT = 10


def compute_metric_changes(updates: DataFrame) -> DataFrame:
    """Return each timestamped edit with its popularity ``band`` and metric changes, where known.

    Ratings use the difference and counts use the smoothed log ratio. Count increases are discounted
    by the time since the previous edit; decreases are not, as elapsed time cannot explain them.
    """
    edits = deduplicate_and_bucket_edits(get_timestamped_edits(updates, METRICS))
    edits_with_previous = with_previous(
        edits, "game_id", EDIT_ORDER, [*METRICS, "updated"]
    )
    elapsed_days = (
        unix_micros("updated") - unix_micros("previous.updated")
    ) / MICROS_PER_DAY

    def compute_change(metric: str) -> Column:
        current = col(metric).cast("double")
        previous = col("previous")[metric].cast("double")
        if metric == "rating":
            return when((current > 0) & (previous > 0), current - previous)
        log_ratio = log(current + SMALL_COUNT) - log(previous + SMALL_COUNT)
        growth = when((current >= 0) & (previous >= 0), log_ratio)
        return least(growth, growth / sqrt(1 + elapsed_days))

    band = floor(log10(greatest("previous.ratings_count", lit(1)))).alias("band")
    change_columns = [compute_change(metric).alias(metric) for metric in METRICS]
    return edits_with_previous.select(
        "update_no", "game_id", "updated", band, *change_columns
    )


def train(changes: DataFrame) -> DataFrame:
    """Compute each metric's median change (``typical``) and ``spread`` per band (at most 20)."""

    def compute_baseline(metric: str) -> Column:
        quantiles = percentile_approx(metric, [0.05, 0.5, 0.95])
        spread = greatest((quantiles[2] - quantiles[0]) / 2, lit(MIN_SPREAD))
        return struct(quantiles[1].alias("typical"), spread.alias("spread"))

    return changes.groupBy("band").agg(
        *[compute_baseline(name).alias(f"{name}_norm") for name in METRICS]
    )


def predict(baselines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each edit's largest deviation as ``score``, with a ``reason`` if it is suspicious."""

    def compute_deviation(metric: str) -> Column:
        baseline = col(f"{metric}_norm")
        deviation = (col(metric) - baseline["typical"]) / baseline["spread"]
        reason = when(deviation < 0, f"{metric} fell").otherwise(f"{metric} rose")
        abs_deviation = coalesce(F.abs(deviation), lit(0.0))
        return struct(abs_deviation.alias("score"), reason.alias("reason"))

    is_suspicious = col("worst.score") >= ANOMALY_THRESHOLD
    return (
        changes.join(broadcast(baselines), "band", "left")
        .withColumn("worst", greatest(*map(compute_deviation, METRICS)))
        .select(
            "update_no",
            "game_id",
            "updated",
            "worst.score",
            is_suspicious.alias("is_suspicious"),
            when(is_suspicious, col("worst.reason")).alias("reason"),
        )
    )


def fit_and_predict(updates: DataFrame, lake: Lake) -> DataFrame:
    """Fit and save baselines, then score every timestamped edit. A game's first edit scores 0."""
    changes = materialize(compute_metric_changes(updates))
    baselines_table = training.get_model_table(lake, MODEL, "norms")
    baselines_table.write(train(changes))
    return predict(baselines_table.read(), changes)


def score(updates: DataFrame, lake: Lake) -> DataFrame:
    """Score new updates against the saved baselines."""
    return predict(
        training.get_model_table(lake, MODEL, "norms").read(),
        compute_metric_changes(updates),
    )
