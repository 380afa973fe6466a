"""Naive baseline forecasts used to benchmark the models.

``persistence`` repeats the latest month. ``seasonal_naive`` repeats the same month a year earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.functions.periods import MONTHS_PER_YEAR, year_from_month_key
from epitide.operators.features import MIN_TRAIN_ROWS
from epitide.operators.series import series_window, lag_name, with_lags
from epitide.study import DEFAULT_STUDY, Study

BASELINE_LAGS = {"persistence": 1, "seasonal_naive": MONTHS_PER_YEAR}


def baselines_from_lags(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return both baseline forecasts in long format, from monthly rows with case lag columns."""
    forecasts = (
        F.struct(
            F.lit(model).alias("model"),
            F.col(lag_name("cases", lag)).alias("predicted"),
        )
        for model, lag in BASELINE_LAGS.items()
    )
    return (
        df.select(*keys, "year_month", "cases", F.inline(F.array(*forecasts)))
        .filter(F.col("predicted").isNotNull())
        .select(
            *keys, "model", "year_month", F.col("cases").alias("actual"), "predicted"
        )
    )


def forecast_baselines(
    series: DataFrame, keys: Sequence[str], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return both baseline forecasts for the test year of gap-free monthly series."""
    lagged_df = with_lags(
        series, series_window(keys, "year_month"), {"cases": [*BASELINE_LAGS.values()]}
    )
    return baselines_from_lags(
        lagged_df.filter(year_from_month_key(F.col("year_month")) == study.last_year),
        keys,
    )


def backtest_by_horizon(
    series: DataFrame, keys: Sequence[str], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the baselines' MAE for each gap-free monthly series and horizon of 1-12 months.

    Each fold is a backtest month whose forecast origin has at least two years of history.
    """
    window = series_window(keys, "year_month")
    case_lags = [
        F.lag("cases", lag).over(window) for lag in range(1, MONTHS_PER_YEAR + 1)
    ]
    folds = (
        series.withColumns(
            {"history": F.array(*case_lags), "nth": F.row_number().over(window)}
        )
        .filter(year_from_month_key(F.col("year_month")) >= study.backtest_start)
        .select(
            *keys,
            "cases",
            "nth",
            F.element_at("history", MONTHS_PER_YEAR).alias("year_before"),
            F.posexplode("history").alias("offset", "at_origin"),
        )
        .withColumn("horizon", F.col("offset") + 1)
        .filter(F.col("nth") - F.col("horizon") >= MIN_TRAIN_ROWS)
    )
    persistence_error = F.sum(F.abs(F.col("cases") - F.col("at_origin")))
    seasonal_error = F.sum(F.abs(F.col("cases") - F.col("year_before")))
    return folds.groupBy(*keys, "horizon").agg(
        F.count("*").alias("folds"),
        (persistence_error / F.count("*")).alias("persistence_mae"),
        (seasonal_error / F.count("*")).alias("seasonal_mae"),
        F.when(persistence_error < seasonal_error, "persistence")
        .when(seasonal_error < persistence_error, "seasonal_naive")
        .otherwise("tie")
        .alias("better"),
    )
