"""Transform raw notifications into the case-level fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.functions import labels
from epitide.functions.parsing import parse_int, tidy
from epitide.functions.periods import MAX_WEEK_NUMBER, period_key
from epitide.operators.relational import with_columns_no_pushdown
from epitide.schemas import (
    FACT_SCHEMA,
    PLACE_NAME_COLUMNS,
    REQUIRED_FIELDS,
    require_columns,
)
from epitide.study import DEFAULT_STUDY, Study

DISCARD_REASONS = (
    "year_unreadable",
    "year_out_of_range",
    "week_unreadable",
    "week_out_of_range",
)

# The district code and the reporting office are identifiers, so they are not normalized.
_CATEGORICAL_FIELDS = (*PLACE_NAME_COLUMNS, "diagnosis_code", "sex", "age_unit")


@cache
def _period_columns() -> dict[str, Column]:
    common_values = {"year": range(1980, 2050), "week": range(1, MAX_WEEK_NUMBER + 1)}
    return {
        name: parse_int(F.col(name), values) for name, values in common_values.items()
    }


@cache
def _derived_column_stages() -> tuple[dict[str, Column], ...]:
    """Return the fact column expressions in three stages, each depending on the previous one.

    The result is cached because every plan starts with these expressions, and building them
    takes several JVM calls per subexpression.
    """
    return (
        {name: tidy(name) for name in _CATEGORICAL_FIELDS},
        {
            "period_key": period_key(F.col("year"), F.col("week")),
            "severity": labels.classify_severity(F.col("disease")),
            "sex": labels.recode(F.col("sex"), labels.SEX_LABELS, labels.UNKNOWN_SEX),
            "age_years": labels.age_in_years(
                parse_int(F.col("age")), F.col("age_unit")
            ),
        },
        {
            "is_severe": labels.severe_flag(F.col("severity")),
            "age_band": labels.age_band(F.col("age_years")),
            "cases": F.lit(1),
        },
    )


def parse_periods(raw_df: DataFrame) -> DataFrame:
    """Validate that all required columns are present, then parse year and week."""
    return with_columns_no_pushdown(
        require_columns(raw_df, REQUIRED_FIELDS, "the notifications"),
        **_period_columns(),
    )


@cache
def has_valid_period(study: Study = DEFAULT_STUDY) -> Column:
    """Return whether the parsed year and week are in range. No other field can reject a row."""
    in_study = F.col("year").between(study.first_year, study.last_year)
    return in_study & F.col("week").between(1, MAX_WEEK_NUMBER)


def discard_reason(study: Study = DEFAULT_STUDY) -> Column:
    """Return the first of :data:`DISCARD_REASONS` that applies to a parsed row, or null."""
    year, week = F.col("year"), F.col("week")
    conditions = (
        year.isNull(),
        ~year.between(study.first_year, study.last_year),
        week.isNull(),
        ~week.between(1, MAX_WEEK_NUMBER),
    )
    return labels.first_match(zip(conditions, DISCARD_REASONS, strict=True))


def standardize(parsed_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Derive the fact columns from parsed notifications, passing ``carry`` columns through first."""
    for columns in _derived_column_stages():
        parsed_df = parsed_df.withColumns(columns)
    return parsed_df.selectExpr(*carry, *FACT_SCHEMA)


def build_fact(
    raw_df: DataFrame, study: Study = DEFAULT_STUDY, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one cleaned row per notification with a valid year and week. Supports streaming.

    Notifications have no unique key, so identical rows are separate cases and are not deduplicated.
    """
    return standardize(parse_periods(raw_df).filter(has_valid_period(study)), carry)


def rejected_rows(raw_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the rows that :func:`build_fact` rejects, with their raw values and a ``reason``."""
    parsed_df = parse_periods(raw_df.withColumn("as_written", F.struct("*")))
    reason = discard_reason(study)
    return parsed_df.filter(reason.isNotNull()).select(
        "as_written.*", reason.alias("reason")
    )
