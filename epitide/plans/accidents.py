"""Plans for cleaning road accident data and building the yearly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitide.jobs.accidents import publish_accident_report, publish_accidents
from epitide.operators.accidents import REPORT_YEAR
from epitide.plans.folders import outputs, table


def accident_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a spreadsheet export of accidents and write it as a typed table."""
    return publish_accidents(
        table(spark, data_dir, "road_accidents"), outputs(spark, output_dir)
    )


def accident_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish a year's accidents, deaths and mean casualties: overall, by month and by state."""
    raw = table(spark, data_dir, "road_accidents")
    return publish_accident_report(raw, outputs(spark, output_dir), year)
