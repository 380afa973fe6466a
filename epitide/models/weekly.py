"""National weekly forecast model and its evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.models import SEED
from epitide.models.forest import RandomForestConfig, predict_cases
from epitide.operators.features import WEEKLY_INPUTS, is_test, random_split
from epitide.operators.scoring import score_forecasts

# The national series has one row per week regardless of input size, so two partitions suffice.
WEEKLY_FOREST = RandomForestConfig(
    "weekly_forest", WEEKLY_INPUTS, trees=150, depth=8, partitions=2
)
HOLDOUT_SHARE = 0.2
IMPORTANCE_DIGITS = 4

WEEK_KEYS = ("year", "week")


def score_with_baselines(forecasts: DataFrame) -> DataFrame:
    """Score the forest (``out_of_time``) alongside the persistence and seasonal naive baselines.

    A forest cannot extrapolate beyond its training range, so a baseline may win in a record year.
    """
    column_by_model = {
        "out_of_time": "predicted",
        "persistence": "lag1",
        "seasonal_naive": "lag52",
    }
    columns = [F.col(column).alias(model) for model, column in column_by_model.items()]
    long_df = forecasts.unpivot("actual", columns, "model", "predicted")
    return score_forecasts(long_df, ["model"], rounded=True)


def rounded_prediction() -> Column:
    """Round the prediction half up to an integer for publishing."""
    return F.round("predicted").cast("long").alias("predicted")


def predict_random_holdout(
    features: DataFrame,
    forest: RandomForestConfig = WEEKLY_FOREST,
    test_fraction: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Refit on a random subset of weeks and predict the held-out weeks.

    Held-out weeks are interleaved with training weeks, so this measures interpolation. It shows
    how well the forest has learned the dynamics, not how well it forecasts an unseen year.
    """
    split_df = features.withColumn(
        "split", random_split(WEEK_KEYS, test_fraction, seed)
    )
    return predict_cases(forest.fit(split_df), split_df).select(
        *WEEK_KEYS,
        "actual",
        "split",
        F.when(is_test(), F.col("predicted")).alias("predicted"),
    )
