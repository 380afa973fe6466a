"""Seasonal ARIMA (1,0,1)(1,1,0) with period 12 for every series of a monthly panel."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.functions.labels import first_match
from epitide.models.folds import fit_folds, holdout_folds
from epitide.models.kernels.arma import NUM_ARMA_TERMS, SEASONAL_PERIOD, forecast_counts

REASON_TOO_SHORT = "too few training months"
REASON_DIVERGED = "the forecast diverges"

# A forecast outside the 64-bit integer range has diverged, and squaring its error could overflow.
_MAX_CASES = 2.0**63

# Number of series per vectorised fit. A block of this size fits in the CPU cache.
_BLOCK_SIZE = 256


def forecast_seasonal_arima(
    df: DataFrame, keys: Sequence[str], regressors: Sequence[str] = ()
) -> DataFrame:
    """Fit each series on its ``train`` rows and forecast its ``test`` rows, up to 12 steps ahead.

    The model is fitted to ``ln(1 + cases)`` without an intercept. A series that cannot be
    fitted gets null predictions and an ``error``, without affecting the others. ``year_before``
    holds the cases lagged by twelve rows, which callers can use as a fallback.

    Args:
        df: Monthly rows with ``year_month``, ``cases`` and ``split`` columns.
        regressors: Exogenous regressor columns, also required for the test rows. A missing value
            is treated as no year-over-year change.
    """
    num_regressors = len(regressors)

    def fit_batch(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray]]:
        for start in range(0, len(batch), _BLOCK_SIZE):
            block = batch[start : start + _BLOCK_SIZE]
            yield from zip(
                forecast_counts(
                    list(block["history"]), list(block["inputs"]), num_regressors
                )
            )

    folds_df = holdout_folds(df, keys, regressors).withColumn(
        "year_before", F.slice("history", -SEASONAL_PERIOD, F.size("year_month"))
    )
    forecast = F.slice("forecast", 1, F.size("year_month"))
    error = first_match(
        [
            (
                F.col("train_rows")
                <= 2 * SEASONAL_PERIOD + NUM_ARMA_TERMS + num_regressors,
                REASON_TOO_SHORT,
            ),
            (
                F.exists(
                    forecast, lambda value: value.isNull() | (value >= _MAX_CASES)
                ),
                REASON_DIVERGED,
            ),
        ]
    )
    test_months = F.arrays_zip("year_month", "actual", "year_before", "forecast")
    return (
        fit_folds(folds_df, fit_batch, forecast="array<double>")
        .withColumns({"error": error, "forecast": forecast})
        .select(
            *keys,
            "train_rows",
            "error",
            F.posexplode(test_months).alias("step", "month"),
        )
        .select(
            *keys,
            "month.year_month",
            (F.col("step") + 1).alias("horizon"),
            F.col("train_rows").cast("int").alias("train_months"),
            "month.actual",
            F.when(F.col("error").isNull(), F.col("month.forecast")).alias("predicted"),
            "error",
            "month.year_before",
        )
    )
