"""Time series in long format: one row per series key and period.

All windows run over aggregated counts, never case-level rows. Each window partition is one
series, so it holds at most 53 rows per year, even for the national series, which has no keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epitide.functions.periods import (
    MONTHS_PER_YEAR,
    month_key_from_ordinal,
    month_ordinal,
)
from epitide.operators.counts import (
    NATIONAL_KEYS,
    case_counts,
    case_month,
    materialize_aggregate,
    drop_null_keys,
    monthly_counts,
)
from epitide.runtime import repartition_by_keys
from epitide.study import DEFAULT_STUDY, Study


def _measure_columns(counts: DataFrame) -> list[str]:
    return [name for name in ("cases", "severe_cases") if name in counts.columns]


def series_window(keys: Sequence[str], *period_cols: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``period_cols``."""
    return Window.partitionBy(*keys).orderBy(*period_cols)


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    last: int | Column,
    first: int | None = None,
) -> DataFrame:
    """Add a zero-count row for each integer value of ``period_col`` missing from a series.

    A series runs from ``first`` (by default, its own first row) through ``last``. Each row is
    exploded to cover the gap after it, which avoids a calendar join and keeps the result
    partitioned by ``keys`` for downstream windows.
    """
    if not keys and first is not None:
        # Generate the national series even if the input is empty.
        calendar = counts.sparkSession.range(first, last + 1, numPartitions=1)
        periods = calendar.select(F.col("id").cast("int").alias(period_col))
        filled = periods.join(counts, period_col, "left")
        return filled.select(period_col, *_measure_columns(counts)).fillna(0)

    period = F.col(period_col)
    window = series_window(keys, period_col)
    start = period
    if first is not None:
        start = F.when(F.lag(period).over(window).isNull(), first).otherwise(period)
    end = F.coalesce(F.lead(period).over(window) - 1, F.lit(last))
    is_observed = period == F.col("observed_at")
    return (
        (repartition_by_keys(counts, *keys) if keys else counts)
        .withColumns({"observed_at": period, "span": F.sequence(start, end)})
        .withColumn(period_col, F.explode("span"))
        .select(
            *keys,
            period_col,
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in _measure_columns(counts)
            ),
        )
    )


def yearly_series(
    fact: DataFrame,
    keys: Sequence[str],
    study: Study = DEFAULT_STUDY,
    whole_study: bool = False,
) -> DataFrame:
    """Return zero-filled yearly counts from each series' first case or for the ``whole_study``."""
    counts = case_counts(drop_null_keys(fact, keys), *keys, "year")
    first = study.first_year if whole_study else None
    return fill_gaps(counts, keys, "year", study.last_year, first)


def monthly_series(
    fact: DataFrame,
    keys: Sequence[str] = NATIONAL_KEYS,
    study: Study = DEFAULT_STUDY,
    whole_study: bool = False,
) -> DataFrame:
    """Return zero-filled monthly counts from each series' first case or for the ``whole_study``."""
    return fill_missing_months(monthly_counts(fact, keys), keys, study, whole_study)


def fill_missing_months(
    counts: DataFrame,
    keys: Sequence[str],
    study: Study = DEFAULT_STUDY,
    whole_study: bool = False,
) -> DataFrame:
    """Zero-fill missing months in counts grouped by ``keys`` and ``year_month``."""
    counts = counts.withColumn("ordinal", month_ordinal(F.col("year_month")))
    first = study.first_year * MONTHS_PER_YEAR if whole_study else None
    last = (study.last_year + 1) * MONTHS_PER_YEAR - 1
    return fill_gaps(counts, keys, "ordinal", last, first).select(
        *keys,
        month_key_from_ordinal(F.col("ordinal")).alias("year_month"),
        *_measure_columns(counts),
    )


def weekly_series(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return zero-filled weekly ``cases`` from each series' first case. Checkpoints the counts.

    No rule determines which years have a week 53, so the calendar is derived from the distinct
    weeks in the data. It has at most 53 rows per year and is broadcast.
    """
    # Keep rows with null keys for now, because their weeks belong in the calendar.
    counts = materialize_aggregate(fact, *keys, "year", "week")
    calendar = F.broadcast(
        counts.select("year", "week")
        .distinct()
        .withColumns(
            {
                "ordinal": F.row_number().over(
                    series_window(NATIONAL_KEYS, "year", "week")
                ),
                "last_ordinal": F.count("*").over(Window.partitionBy()).cast("int"),
            }
        )
    )
    indexed = drop_null_keys(counts, keys).join(calendar, ["year", "week"])
    filled = fill_gaps(indexed, keys, "ordinal", F.col("last_ordinal"))
    return filled.join(calendar, "ordinal").select(
        *keys, "year", "week", *_measure_columns(counts)
    )


def national_and_regional_monthly_counts(fact: DataFrame) -> DataFrame:
    """Count national and regional monthly cases in a single pass, labeled by ``level``."""
    is_national = F.grouping("region") == 1
    return (
        case_counts(fact, "region", case_month())
        .groupingSets(
            [["year_month"], ["region", "year_month"]], "region", "year_month"
        )
        .agg(
            F.when(is_national, "national").otherwise("region").alias("level"),
            F.sum("cases").alias("cases"),
        )
        .filter((F.col("level") == "national") | F.col("region").isNotNull())
        .select("level", "region", "year_month", "cases")
    )


def lag_name(column: str, offset: int) -> str:
    """Return a lag column's name, e.g. ``lag3`` for cases or ``humidity_lag3`` for humidity."""
    return f"lag{offset}" if column == "cases" else f"{column}_lag{offset}"


def with_lags(
    df: DataFrame, window: WindowSpec, lags: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add lag columns. Offsets are in rows, so fill gaps first to lag by periods."""
    return df.withColumns(
        {
            lag_name(column, offset): F.lag(column, offset).over(window)
            for column, offsets in lags.items()
            for offset in offsets
        }
    )


def consecutive_run_id(keys: Sequence[str], period_col: str) -> Column:
    """Return an ID for each run of consecutive periods within a series (gaps and islands)."""
    return F.col(period_col) - F.row_number().over(series_window(keys, period_col))
