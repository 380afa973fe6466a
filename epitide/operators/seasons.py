"""Case seasonality, used to schedule control measures ahead of the peak."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.functions.periods import (
    MONTHS_PER_YEAR,
    WEEKS_PER_YEAR,
    month_from_month_key,
)
from epitide.operators.counts import (
    NATIONAL_KEYS,
    case_counts,
    case_month,
    sum_cases_where,
    drop_null_keys,
)
from epitide.operators.relational import argmax
from epitide.operators.series import series_window, fill_gaps

SEASON_WEEKS = 7


def find_peak_season(
    fact: DataFrame, keys: Sequence[str] = NATIONAL_KEYS, num_weeks: int = SEASON_WEEKS
) -> DataFrame:
    """Find each series' ``num_weeks`` consecutive weeks with the most cases across all years.

    Only weeks 1-52 are used. Seasons do not wrap around the year, and ties go to the earliest.
    """
    filtered = drop_null_keys(fact, keys).filter(F.col("week") <= WEEKS_PER_YEAR)
    weekly = fill_gaps(
        case_counts(filtered, *keys, "week"), keys, "week", WEEKS_PER_YEAR, first=1
    )
    # A frame truncated at year end is a subset of the last full frame, so it is never selected.
    rolling_sum = F.sum("cases").over(
        series_window(keys, "week").rowsBetween(0, num_weeks - 1)
    )
    start_week = argmax("week", "stretch")
    return (
        weekly.withColumn("stretch", rolling_sum)
        .groupBy(*keys)
        .agg(
            start_week.alias("season_start"),
            (start_week + num_weeks - 1).alias("season_end"),
            F.max("stretch").alias("season_cases"),
            F.try_divide(F.max("stretch"), F.sum("cases")).alias("season_share"),
            argmax("week").alias("peak_week"),
        )
    )


def seasonal_profiles(
    fact: DataFrame, keys: Sequence[str], min_cases: int = 24
) -> DataFrame:
    """Return case shares by calendar month as ``shape``, for series with at least ``min_cases``."""
    months = range(1, MONTHS_PER_YEAR + 1)
    shares = (
        sum_cases_where(F.col("month") == month) / F.sum("cases") for month in months
    )
    return (
        case_counts(
            drop_null_keys(fact, keys),
            *keys,
            month_from_month_key(case_month()).alias("month"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("cases").alias("cases"),
            argmax("month").alias("peak_month"),
            F.array(*shares).alias("shape"),
        )
        .filter(F.col("cases") >= min_cases)
    )
