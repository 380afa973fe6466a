"""Forecast accuracy metrics for DataFrames with ``actual`` and ``predicted`` case counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epitide.functions.numeric import round_float_noise

# Decimal places used to report each metric.
SCORE_DIGITS = {"rmse": 1, "mae": 1, "r2": 3}


def scores(rounded: bool = False, over: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions for ``rmse``, ``mae`` and ``r2``.

    Rows with a null prediction are ignored. ``r2`` is null if the actuals are constant.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    error = (F.col("actual") - F.col("predicted")).cast("double")
    mse = apply_window(F.avg(error * error))
    actual = F.when(error.isNotNull(), F.col("actual"))
    # Compare min and max: merging partial aggregates can give constant values a nonzero variance.
    variance = F.when(
        apply_window(F.min(actual)) < apply_window(F.max(actual)),
        apply_window(F.var_pop(actual)),
    )
    metrics = {
        "rmse": F.sqrt(mse),
        "mae": apply_window(F.avg(F.abs(error))),
        "r2": round_float_noise(1 - F.try_divide(mse, variance)),
    }
    return [
        (F.bround(metric, SCORE_DIGITS[name]) if rounded else metric).alias(name)
        for name, metric in metrics.items()
    ]


def score_forecasts(
    forecasts: DataFrame, keys: Sequence[str], rounded: bool = False
) -> DataFrame:
    """Return accuracy metrics per group, with the count of non-null predictions as ``periods``."""
    return forecasts.groupBy(*keys).agg(
        F.count("predicted").alias("periods"), *scores(rounded)
    )


def with_scores(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' rounded accuracy metrics to all of its rows."""
    return forecasts.select("*", *scores(rounded=True, over=Window.partitionBy(*keys)))
