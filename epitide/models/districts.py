"""District-level forecasts and per-district model ranking."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.labels import recode
from epitide.functions.periods import MONTHS_PER_YEAR
from epitide.models.arima import forecast_seasonal_arima
from epitide.models.forest import RandomForestConfig, forecast_test_rows
from epitide.operators.baselines import BASELINE_LAGS, baselines_from_lags
from epitide.operators.counts import DISTRICT_KEYS
from epitide.operators.features import (
    BASE_INPUTS,
    WEEKLY_INPUTS,
    is_train,
    monthly_inputs,
    with_month_split,
)
from epitide.operators.scoring import SCORE_DIGITS, scores
from epitide.runtime import materialize
from epitide.study import DEFAULT_STUDY, Study

POOLED_FOREST = RandomForestConfig(
    "pooled_forest", BASE_INPUTS, trees=16, depth=8, inputs_per_split="0.5", bins=128
)
POOLED_WEEKLY_FOREST = replace(
    POOLED_FOREST, name="pooled_weekly_forest", inputs=WEEKLY_INPUTS
)
MIN_ARIMA_MONTHS = 36

# Maximum forecast horizon of each model, in months after its latest input.
MAX_HORIZONS = {**BASELINE_LAGS, POOLED_FOREST.name: 1, "sarima": MONTHS_PER_YEAR}


def fit_and_forecast(features_df: DataFrame, forest: RandomForestConfig) -> DataFrame:
    """Fit one forest on all ``train`` rows and return the ``test`` rows with predictions."""
    features_df = materialize(features_df)
    return forecast_test_rows(forest.fit(features_df), features_df)


def pooled_forecast(
    series_df: DataFrame,
    study: Study = DEFAULT_STUDY,
    forest: RandomForestConfig = POOLED_FOREST,
) -> DataFrame:
    """Return test-month features and predictions from one forest trained on all districts.

    Pooling lets districts with few cases benefit from the seasonality learned from the others.
    """
    monthly_df = series_df.select(*DISTRICT_KEYS, "year_month", "cases")
    return fit_and_forecast(
        with_month_split(monthly_inputs(monthly_df, DISTRICT_KEYS), study), forest
    )


def arima_forecast(series_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Forecast the test year with a seasonal ARIMA per district with 3+ years of history."""
    train_months = F.count_if(is_train()).over(Window.partitionBy(*DISTRICT_KEYS))
    split_df = with_month_split(series_df, study).withColumn(
        "train_months", train_months
    )
    return forecast_seasonal_arima(
        split_df.filter(F.col("train_months") >= MIN_ARIMA_MONTHS), DISTRICT_KEYS
    )


def rank_models(series_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Score and rank both baselines, the pooled forest and ARIMA in districts with all four."""
    pooled_df = pooled_forecast(series_df, study)
    forecast_dfs = (
        baselines_from_lags(pooled_df, DISTRICT_KEYS),
        pooled_df.withColumn("model", F.lit(POOLED_FOREST.name)),
        arima_forecast(series_df, study).withColumn("model", F.lit("sarima")),
    )
    aligned_dfs = (
        df.select(*DISTRICT_KEYS, "model", "actual", "predicted") for df in forecast_dfs
    )
    district_window = Window.partitionBy(*DISTRICT_KEYS)
    rank = F.row_number().over(
        district_window.orderBy(F.asc_nulls_last("rmse"), "model")
    )
    return (
        reduce(DataFrame.unionByName, aligned_dfs)
        .groupBy(*DISTRICT_KEYS, "model")
        .agg(F.sum("actual").alias("actual_cases"), *scores())
        .withColumns(
            {
                "max_horizon": recode(F.col("model"), MAX_HORIZONS),
                "model_rank": F.when(F.col("rmse").isNotNull(), rank),
                "models": F.count("*").over(district_window),
            }
        )
        .filter(F.col("models") == len(MAX_HORIZONS))
        .select(
            *DISTRICT_KEYS,
            "model",
            "max_horizon",
            "actual_cases",
            *SCORE_DIGITS,
            "model_rank",
        )
    )
