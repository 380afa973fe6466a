"""Random forests and gradient-boosted trees for monthly series, one model per fold.

The trees of a random forest are independent, so each forest is split into subforests (indexed by
the ``grove`` column), and the subforests of all folds and models are distributed across the
cluster in a single stage. A backtest with hundreds of refits runs as one Spark job, whereas MLlib
would run a dozen jobs per refit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.numeric import deterministic_sum
from epitide.models import SEED
from epitide.models.folds import fit_folds, holdout_folds, walk_forward_folds
from epitide.models.kernels.trees import fit_bagged_trees, fit_boosted_trees
from epitide.runtime import get_shuffle_partitions

TREES_PER_SUBFOREST = 50


@dataclass(frozen=True)
class Ensemble:
    """Configuration for regression trees fitted to ``ln(1 + cases)``, without feature subsampling.

    Attributes:
        learning_rate: If set, the trees are boosted. Otherwise they form a random forest.
    """

    name: str
    inputs: tuple[str, ...]
    trees: int
    depth: int
    learning_rate: float | None = None
    seed: int = SEED

    def groves(self) -> list[int]:
        """Return the number of trees in each subforest that can be fitted independently."""
        if self.learning_rate is not None:
            return [self.trees]
        return [
            min(TREES_PER_SUBFOREST, self.trees - start)
            for start in range(0, self.trees, TREES_PER_SUBFOREST)
        ]


def _distinct_inputs(models: Sequence[Ensemble]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.inputs))


def _distribute_fit_tasks(
    folds_df: DataFrame, keys: Sequence[str], models: Sequence[Ensemble]
) -> DataFrame:
    """Explode each fold into one row per model and subforest, across consecutive partitions."""
    subforests = (
        F.struct(F.lit(model.name).alias("model"), F.lit(subforest_id).alias("grove"))
        for model in models
        for subforest_id in range(len(model.groves()))
    )
    num_partitions = get_shuffle_partitions(folds_df.sparkSession)
    first_partition = F.pmod(F.hash(*keys, "train_rows"), F.lit(num_partitions))
    return (
        folds_df.filter(F.col("train_rows") > 0)
        .select("*", F.posexplode(F.array(*subforests)).alias("turn", "part"))
        .repartitionById(num_partitions, first_partition + F.col("turn"))
        .select(*folds_df.columns, "part.*")
    )


def _fit_subforests(
    folds_df: DataFrame, keys: Sequence[str], models: Sequence[Ensemble]
) -> DataFrame:
    """Return one row per fold, model and subforest, with its weighted share of the ``output``."""
    feature_cols = _distinct_inputs(models)
    model_configs = {model.name: (vars(model), model.groves()) for model in models}

    def fit_batch(batch: pd.DataFrame) -> Iterator[tuple]:
        for fold in batch.itertuples():
            config, subforest_sizes = model_configs[fold.model]
            feature_indices = [feature_cols.index(name) for name in config["inputs"]]
            features = fold.inputs.reshape(-1, len(feature_cols))[:, feature_indices]
            target = np.log1p(fold.history)
            num_trees = subforest_sizes[fold.grove]
            max_depth = config["depth"]
            learning_rate = config["learning_rate"]
            rng = np.random.default_rng([config["seed"], fold.grove])
            if learning_rate is None:
                predictions, feature_gains = fit_bagged_trees(
                    features, target, num_trees, max_depth, rng
                )
                bounds = np.array([fold.history.min(), fold.history.max()], dtype=float)
            else:
                predictions, feature_gains = fit_boosted_trees(
                    features, target, num_trees, max_depth, learning_rate, rng
                )
                bounds = np.array([-np.inf, np.inf])
            yield predictions * num_trees / config[
                "trees"
            ], bounds, feature_gains, list(config["inputs"])

    numeric_fields = dict.fromkeys(("output", "bounds", "removed"), "array<double>")
    return fit_folds(
        _distribute_fit_tasks(folds_df, keys, models),
        fit_batch,
        **numeric_fields,
        feature="array<string>",
    )


def fit_holdout(
    df: DataFrame, keys: Sequence[str], models: Sequence[Ensemble]
) -> DataFrame:
    """Fit each model once per series, on the rows whose ``split`` is ``train``."""
    return _fit_subforests(
        holdout_folds(df, keys, _distinct_inputs(models)), keys, models
    )


def fit_walk_forward(
    df: DataFrame, keys: Sequence[str], models: Sequence[Ensemble], first_year: int
) -> DataFrame:
    """Refit each model before every month of each series, starting in ``first_year``."""
    folds_df = walk_forward_folds(df, keys, _distinct_inputs(models), first_year)
    return _fit_subforests(folds_df, keys, models)


def explode_predictions(fits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``actual`` and ``predicted`` cases per series, model and test month.

    Predictions are clipped to ``bounds`` so that rounding errors cannot push a random forest
    outside the range of its training cases.
    """
    test_months = F.inline(F.arrays_zip("year_month", "actual", "output"))
    predicted_cases = F.expm1(deterministic_sum(F.col("output")))
    bounds = F.col("bounds")
    return (
        fits_df.select(*keys, "model", "train_rows", "bounds", test_months)
        .groupBy(*keys, "model", "year_month", "train_rows", "actual", "bounds")
        .agg(
            F.least(F.greatest(predicted_cases, bounds[0]), bounds[1]).alias(
                "predicted"
            )
        )
        .drop("bounds")
    )


def importances(fits_df: DataFrame, keys: Sequence[str], digits: int) -> DataFrame:
    """Return feature importances per series and model, as shares of squared error reduction."""
    gain = F.col("removed")
    importance = F.try_divide(
        gain, F.sum(gain).over(Window.partitionBy(*keys, "model"))
    )
    return (
        fits_df.select(*keys, "model", F.inline(F.arrays_zip("feature", "removed")))
        .groupBy(*keys, "model", "feature")
        .agg(deterministic_sum(gain).alias("removed"))
        .withColumn("importance", F.bround(F.coalesce(importance, F.lit(0.0)), digits))
        .drop("removed")
    )
