"""Project the twelve months after the data ends, without climate features (not yet known)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.numeric import round_float_noise
from epitide.functions.periods import MONTHS_PER_YEAR, month_key, month_from_month_key
from epitide.models.arima import forecast_seasonal_arima
from epitide.operators.counts import NATIONAL_KEYS
from epitide.operators.features import MONTHLY_LAGS, with_month_split
from epitide.operators.relational import argmax
from epitide.operators.series import monthly_series
from epitide.runtime import materialize
from epitide.study import DEFAULT_STUDY, Study

_MAX_LAG = max(MONTHLY_LAGS)


def project_by_arima(
    fact: DataFrame, keys: Sequence[str] = NATIONAL_KEYS, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Project next year's monthly cases with one seasonal ARIMA model per series.

    A series that is too short to fit falls back to its previous year's values.
    """
    next_study = study.next_season()
    monthly_df = with_month_split(
        monthly_series(fact, keys, next_study, whole_study=True), next_study
    )
    forecast = F.coalesce(F.rint("predicted").try_cast("long"), F.col("year_before"))
    window = Window.partitionBy(*keys)
    return (
        forecast_seasonal_arima(monthly_df, keys)
        .withColumn("projected", F.greatest(forecast, F.lit(0)))
        .select(
            *keys,
            "year_month",
            "horizon",
            "projected",
            F.sum("projected").over(window).alias("projected_total"),
            (F.col("horizon") == argmax("horizon", "projected").over(window)).alias(
                "is_peak"
            ),
        )
    )


def summarize_projection(
    projection: DataFrame, keys: Sequence[str] = NATIONAL_KEYS
) -> DataFrame:
    """Return the projected total, peak month and peak cases for each series."""
    return projection.groupBy(*keys).agg(
        F.sum("projected").alias("projected_total"),
        month_from_month_key(argmax("year_month", "projected")).alias(
            "projected_peak_month"
        ),
        F.max("projected").alias("projected_peak_cases"),
    )


def fit_least_squares(
    df: DataFrame, terms: Sequence[Column], target: Column
) -> list[float]:
    """Solve the normal equations for the coefficients of ``terms``, in one pass over the data.

    If the system is rank-deficient, return the minimum-norm solution.
    """
    terms_df = df.select(
        *(term.alias(f"x{n}") for n, term in enumerate([*terms, target]))
    )
    num_columns = len(terms_df.columns)
    pairs = list(combinations_with_replacement(range(num_columns), 2))
    sums = terms_df.agg(
        *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs)
    ).first()
    moments = np.zeros((num_columns, num_columns))
    for (i, j), value in zip(pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = value or 0.0
    return np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-12)[0].tolist()


def _regression_terms(month: Column, lags: Sequence[Column]) -> list[Column]:
    angle = month * (2 * math.pi / MONTHS_PER_YEAR)
    return [F.lit(1.0), F.sin(angle), F.cos(angle), *lags]


def project_by_autoregression(
    series: DataFrame, keys: Sequence[str], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Project next year's cases for gap-free monthly series with one pooled log-linear model.

    Each series is collected into an array of log cases, used for both fitting and projection.
    The forecast is recursive: each projected month becomes a lag for later months. The twelve
    steps run as an array fold within the series' row, so they need no extra jobs or shuffles.
    """
    log_cases = F.sort_array(
        F.collect_list(F.struct("year_month", F.log1p("cases").alias("level")))
    )
    history = F.col("past")
    months_back = F.col("months_back")
    history_df = materialize(
        series.groupBy(*keys)
        .agg(log_cases["level"].alias("past"))
        .filter(F.size(history) >= _MAX_LAG)
    )

    # Every series ends in December, so the offset from the end determines the calendar month.
    samples = history_df.withColumn(
        "months_back", F.explode(F.sequence(F.lit(1), F.size(history)))
    )
    coefficients = fit_least_squares(
        samples.filter(months_back + _MAX_LAG <= F.size(history)),
        _regression_terms(
            1 - months_back,
            [F.element_at(history, -months_back - n) for n in MONTHLY_LAGS],
        ),
        F.element_at(history, -months_back),
    )

    def append_forecast(acc: Column, month: Column) -> Column:
        terms = _regression_terms(month, [F.element_at(acc, -n) for n in MONTHLY_LAGS])
        prediction = sum(
            term * coef for term, coef in zip(terms, coefficients, strict=True)
        )
        return F.concat(acc, F.array(F.greatest(prediction, F.lit(0.0))))

    extended = F.aggregate(
        F.sequence(F.lit(1), F.lit(MONTHS_PER_YEAR)), history, append_forecast
    )
    next_year = F.slice(extended, -MONTHS_PER_YEAR, MONTHS_PER_YEAR)
    horizon = F.col("step") + 1
    return (
        history_df.withColumn(
            "cases", F.transform(next_year, lambda x: round_float_noise(F.expm1(x)))
        )
        .withColumn(
            "projected_total", F.aggregate("cases", F.lit(0.0), lambda acc, x: acc + x)
        )
        .select(
            *keys,
            "projected_total",
            F.posexplode_outer("cases").alias("step", "projected"),
        )
        .select(
            *keys,
            month_key(F.lit(study.last_year + 1), horizon).alias("year_month"),
            horizon.alias("horizon"),
            "projected",
            "projected_total",
        )
    )
