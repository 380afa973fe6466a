"""Case count aggregations, the first step of nearly every analysis.

Counts are partially aggregated in each task before the shuffle. A district or region with a third
of all cases therefore causes no skew, and downstream steps process only small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.functions.periods import week_to_month
from epitide.operators.relational import block_filter_pushdown
from epitide.runtime import materialize

NATIONAL_KEYS: tuple[str, ...] = ()
REGION_KEYS = ("region",)
DISTRICT_KEYS = ("geo_code",)


def total(measure: str | Column = "cases") -> Column:
    """Sum a count measure, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(measure), F.lit(0))


def sum_cases_where(condition: Column) -> Column:
    """Sum ``cases`` over the rows that match a condition."""
    return total(F.when(condition, F.col("cases")))


def filter_years(fact: DataFrame, years: range) -> DataFrame:
    """Filter cases to a range of years, enabling partition pruning on a stored fact table."""
    return fact.filter(F.col("year").between(years[0], years[-1]))


def drop_null_keys(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, since they belong to no series."""
    for key in keys:
        fact = fact.filter(F.col(key).isNotNull())
    return fact


def case_counts(fact: DataFrame, *by: str | Column) -> DataFrame:
    """Sum ``cases`` per observed group, and ``severe_cases`` if the fact has ``is_severe``.

    Null keys form their own group.
    """
    aliases = {"cases": "cases", "is_severe": "severe_cases"}
    return fact.groupBy(*by).agg(
        *(F.sum(m).alias(aliases[m]) for m in aliases if m in fact.columns)
    )


def weekly_counts(fact: DataFrame, keys: Sequence[str] = NATIONAL_KEYS) -> DataFrame:
    """Count cases per series, ``year`` and ``week``. Weeks without cases are omitted."""
    return case_counts(drop_null_keys(fact, keys), *keys, "year", "week")


def monthly_counts(fact: DataFrame, keys: Sequence[str] = NATIONAL_KEYS) -> DataFrame:
    """Count cases per series and ``year_month``. Months without cases are omitted."""
    return block_filter_pushdown(
        case_counts(drop_null_keys(fact, keys), *keys, case_month()), "year_month"
    )


def case_month() -> Column:
    """Derive ``year_month`` from a fact row's year and week."""
    return week_to_month(F.col("year"), F.col("week")).alias("year_month")


def aggregate_fact(fact: DataFrame, *grain: str, severity: bool = False) -> DataFrame:
    """Aggregate the fact table to a coarser grain.

    The measures keep their names, so the result can replace the fact table in any operator
    that needs no finer-grained column.

    Args:
        severity: Whether to keep ``is_severe``. If false, the disease text is never read.
    """
    measures = ("cases", "is_severe") if severity else ("cases",)
    return fact.groupBy(*grain).agg(*(F.sum(name).alias(name) for name in measures))


def materialize_aggregate(
    fact: DataFrame, *grain: str, severity: bool = False
) -> DataFrame:
    """Materialize :func:`aggregate_fact`, so a job that reuses it scans the fact table only once."""
    return materialize(aggregate_fact(fact, *grain, severity=severity))
