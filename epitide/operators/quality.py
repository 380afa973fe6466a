"""Data quality metrics for rows discarded during cleaning and rows kept with defects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from epitide.functions import labels
from epitide.functions.parsing import is_digit_code, tidy
from epitide.operators.cleaning import (
    DISCARD_REASONS,
    discard_reason,
    parse_periods,
    standardize,
)
from epitide.operators.dimensions import has_valid_place_names
from epitide.study import DEFAULT_STUDY, Study

GEO_CODE_DIGITS = 6


def audit_metrics() -> list[Column]:
    """Return aggregate expressions counting rows read, kept, and discarded for each ``reason``."""
    reason = F.col("reason")
    return [
        F.count("*").alias("rows_read"),
        F.count_if(reason.isNull()).alias("rows_kept"),
        F.count(reason).alias("rows_discarded"),
        *(F.count_if(reason == name).alias(name) for name in DISCARD_REASONS),
    ]


def load_audit(raw: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return one row counting the notifications read, kept, and discarded for each reason."""
    return (
        parse_periods(raw)
        .select(discard_reason(study).alias("reason"))
        .agg(*audit_metrics())
    )


def build_fact_with_audit(
    raw: DataFrame, audit: Observation, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the fact rows. The first action records :func:`load_audit` metrics in ``audit``."""
    classified = parse_periods(raw).withColumn("reason", discard_reason(study))
    return standardize(
        classified.observe(audit, *audit_metrics()).filter(F.isnull("reason"))
    )


def office_quality(fact: DataFrame) -> DataFrame:
    """Count the cases with each type of data quality defect, per reporting office and year."""
    expected_code = labels.recode(F.col("severity"), labels.SEVERITY_CODES)
    is_severity_unknown = F.col("severity") == labels.UNKNOWN_SEVERITY
    defect_conditions = {
        "no_sex": F.col("sex") == labels.UNKNOWN_SEX,
        "no_age": F.col("age_years").isNull(),
        "no_severity": is_severity_unknown,
        "code_mismatch": ~is_severity_unknown
        & ~F.col("diagnosis_code").eqNullSafe(expected_code),
        "bad_geo_code": ~is_digit_code(F.col("geo_code"), GEO_CODE_DIGITS),
        "damaged_name": ~has_valid_place_names(),
    }
    return fact.groupBy(tidy("health_office").alias("health_office"), "year").agg(
        F.count("*").alias("cases"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )
