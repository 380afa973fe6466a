"""Monthly model comparison: rank the forecasters and measure the effect of climate features."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.functions.labels import first_match
from epitide.functions.periods import month_from_month_key
from epitide.models import ensembles
from epitide.models.arima import forecast_seasonal_arima
from epitide.models.ensembles import Ensemble
from epitide.operators.baselines import BASELINE_LAGS, baselines_from_lags
from epitide.operators.counts import NATIONAL_KEYS, REGION_KEYS
from epitide.operators.features import (
    BASE_INPUTS,
    CLIMATE_INPUTS,
    EXOGENOUS_INPUTS,
    LAGGED_CLIMATE_INPUTS,
    REGIONAL_INPUTS,
    is_test,
    is_train,
    filter_eligible_series,
    regional_monthly_inputs,
)
from epitide.operators.leaders import region_weights
from epitide.operators.scoring import SCORE_DIGITS, scores, with_scores
from epitide.study import DEFAULT_STUDY, Study

# Tree models in the comparison, with their features and hyperparameters.
FOREST = Ensemble("forest", BASE_INPUTS, trees=400, depth=8)
FOREST_CLIMATE = replace(FOREST, name="forest_climate", inputs=CLIMATE_INPUTS)
BOOSTED = Ensemble("boosted", BASE_INPUTS, trees=400, depth=3, learning_rate=0.05)
BOOSTED_CLIMATE = replace(BOOSTED, name="boosted_climate", inputs=CLIMATE_INPUTS)
TREE_MODELS = (FOREST, FOREST_CLIMATE, BOOSTED, BOOSTED_CLIMATE)

# The climate models above use the target month's weather. These variants can run a month ahead.
LAGGED_CLIMATE_MODELS = tuple(
    replace(model, name=f"{model.name}_lagged_climate", inputs=LAGGED_CLIMATE_INPUTS)
    for model in (FOREST, BOOSTED)
)

BACKTEST_FORESTS = (replace(FOREST, trees=200), replace(FOREST_CLIMATE, trees=200))
REGIONAL_FOREST = Ensemble("regional_forest", REGIONAL_INPUTS, trees=300, depth=8)
ARIMA_REGRESSORS = {"sarima": (), "sarimax": EXOGENOUS_INPUTS}

# Models plotted on the dashboard alongside actual cases and the persistence baseline.
CHARTED_MODELS = (FOREST, BOOSTED_CLIMATE)
IMPORTANCE_DIGITS = 3


def compare_models(features: DataFrame, tree_forecasts: DataFrame) -> DataFrame:
    """Return one row of metrics for each of the eight models, or an ``error`` if scoring failed.

    The baselines and tree models use each test month's actual lags. The ARIMA models forecast the
    whole test year from its start, which is harder. All models receive the same rows, and ARIMA
    treats them as consecutive months. Months dropped for missing climate data therefore misalign
    its seasonality, which degrades its scores if they fall in the last two years.

    Args:
        features: National monthly features, including the ``split`` column.
        tree_forecasts: Predictions of :data:`TREE_MODELS` for those rows.
    """
    forecasts = [
        baselines_from_lags(features.filter(is_test()), NATIONAL_KEYS),
        tree_forecasts,
        *(
            forecast_seasonal_arima(features, NATIONAL_KEYS, regressors).withColumn(
                "model", F.lit(name)
            )
            for name, regressors in ARIMA_REGRESSORS.items()
        ),
    ]
    scores_df = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), forecasts)
        .groupBy("model")
        .agg(*scores(rounded=True), F.max("error").alias("error"))
    )
    model_names = [
        *BASELINE_LAGS,
        *(model.name for model in TREE_MODELS),
        *ARIMA_REGRESSORS,
    ]
    error = first_match(
        [
            (F.col("test_rows") == 0, "no test rows"),
            (F.col("rmse").isNull(), F.coalesce("error", F.lit("no training rows"))),
        ]
    )
    return (
        features.agg(
            F.count_if(is_train()).alias("train_rows"),
            F.count_if(is_test()).alias("test_rows"),
        )
        .withColumn("model", F.explode(F.lit(model_names)))
        .join(scores_df, "model", "left")
        .select("model", "train_rows", "test_rows", *SCORE_DIGITS, error.alias("error"))
    )


def build_prediction_table(features: DataFrame, tree_forecasts: DataFrame) -> DataFrame:
    """Return the actual cases and three forecasts for each test month, as integers."""
    model_names = [model.name for model in CHARTED_MODELS]
    wide_df = (
        tree_forecasts.groupBy("year_month")
        .pivot("model", model_names)
        .agg(F.first("predicted"))
    )
    return (
        features.filter(is_test())
        .join(wide_df, "year_month", "left")
        .select(
            month_from_month_key(F.col("year_month")).alias("month"),
            F.col("cases").alias("actual"),
            *(F.rint(name).try_cast("long").alias(name) for name in model_names),
            F.col("lag1").alias("persistence"),
        )
    )


def backtest_forests(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Run a walk-forward backtest, refitting the forests before each backtest month."""
    fits = ensembles.fit_walk_forward(
        features, NATIONAL_KEYS, BACKTEST_FORESTS, study.backtest_start
    )
    return with_scores(ensembles.explode_predictions(fits, NATIONAL_KEYS), ["model"])


def forecast_top_regions(
    fact: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
    model: Ensemble = REGIONAL_FOREST,
) -> DataFrame:
    """Fit and score a separate model for each top region with enough monthly history."""
    top_regions = F.broadcast(region_weights(fact, study.leading_regions))
    features = regional_monthly_inputs(
        fact.join(top_regions, "region", "left_semi"), panel, study
    )
    fits = ensembles.fit_holdout(
        filter_eligible_series(features, REGION_KEYS), REGION_KEYS, [model]
    )
    return with_scores(
        ensembles.explode_predictions(fits, REGION_KEYS).drop("model"), REGION_KEYS
    )
