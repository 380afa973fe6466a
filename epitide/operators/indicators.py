"""Key indicators (KPIs) at the national level and any subnational level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.functions.numeric import percentage
from epitide.functions.periods import period_key_from_ordinal, week_ordinal
from epitide.operators.counts import case_counts, sum_cases_where, drop_null_keys, total
from epitide.operators.relational import nulls_last_sort_fields, argmax
from epitide.study import DEFAULT_STUDY, Study

KPI_COLUMNS = {
    "total_cases": "bigint",
    "total_severe": "bigint",
    "severe_pct": "double",
    "years_covered": "string",
    "peak_year": "int",
    "peak_year_cases": "bigint",
    "top_region": "string",
    "top_region_cases": "bigint",
    "region_count": "bigint",
    "recent_cases": "bigint",
    "recent_pct": "double",
}


def _percentage_columns() -> dict[str, Column]:
    return {
        "severe_pct": percentage(F.col("total_severe"), F.col("total_cases")),
        "recent_pct": percentage(F.col("recent_cases"), F.col("total_cases")),
    }


def national_indicators(fact: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute the dashboard's eleven KPIs as one row, in a single scan of the fact table."""
    subtotals = (
        case_counts(fact, "year", "region")
        .groupingSets([["year"], ["region"]], "year", "region")
        .agg(F.sum("cases").alias("cases"), F.sum("severe_cases").alias("severe_cases"))
    )
    is_year = F.col("year").isNotNull()
    is_region = F.col("year").isNull()

    def get_top_by_cases(label: str, condition: Column) -> Column:
        sort_key = F.struct(
            (-F.col("cases")).alias("falling"), *nulls_last_sort_fields(label), "cases"
        )
        return F.min(F.when(condition, sort_key))

    peak_year = get_top_by_cases("year", is_year)
    top_region = get_top_by_cases("region", is_region)
    return (
        subtotals.agg(
            sum_cases_where(is_year).alias("total_cases"),
            total(F.when(is_year, F.col("severe_cases"))).alias("total_severe"),
            F.lit(f"{study.first_year}-{study.last_year}").alias("years_covered"),
            peak_year["year"].alias("peak_year"),
            peak_year["cases"].alias("peak_year_cases"),
            top_region["region"].alias("top_region"),
            top_region["cases"].alias("top_region_cases"),
            F.count_if(is_region).alias("region_count"),
            sum_cases_where(F.col("year").isin(study.recent_years)).alias(
                "recent_cases"
            ),
        )
        .withColumns(_percentage_columns())
        .select(*KPI_COLUMNS)
    )


def place_indicators(
    fact: DataFrame, keys: Sequence[str], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute total cases, severity, first and last week, peak year and recent share per place."""
    ordinal = week_ordinal(F.col("year"), F.col("week"))
    yearly_counts = (
        drop_null_keys(fact, keys)
        .groupBy(*keys, "year")
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("is_severe").alias("severe_cases"),
            F.min(ordinal).alias("first_week"),
            F.max(ordinal).alias("last_week"),
        )
    )
    return (
        yearly_counts.groupBy(*keys)
        .agg(
            F.sum("cases").alias("total_cases"),
            F.sum("severe_cases").alias("total_severe"),
            period_key_from_ordinal(F.min("first_week")).alias("first_period"),
            period_key_from_ordinal(F.max("last_week")).alias("last_period"),
            argmax("year").alias("peak_year"),
            F.max("cases").alias("peak_year_cases"),
            sum_cases_where(F.col("year").isin(study.recent_years)).alias(
                "recent_cases"
            ),
        )
        .withColumns(_percentage_columns())
        .select(
            *keys,
            "total_cases",
            "total_severe",
            "severe_pct",
            "first_period",
            "last_period",
            "peak_year",
            "peak_year_cases",
            "recent_cases",
            "recent_pct",
        )
    )


def case_share(fact: DataFrame, condition: Column, name: str) -> DataFrame:
    """Return one row with the percentage of cases matching a condition; null if there are no cases."""
    return fact.agg(percentage(sum_cases_where(condition), total()).alias(name))
