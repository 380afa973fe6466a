"""Publish the cleaned road accidents table and its dashboard tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.operators import accidents
from epitide.runtime import materialize, run_concurrently
from epitide.sources.outputs import OutputFolder, collect_single_record

ACCIDENTS_TABLE = "accidents"
AUDIT_TABLE = "accident_audit"

# Report table name -> (aggregation level, dimension columns).
_REPORT_TABLES = {
    "accident_indicators": ("total", []),
    "accidents_by_month": ("month", ["month"]),
    "accidents_by_state": ("state", ["state_name"]),
}
_MEASURES = ["accidents", "deaths", "mean_casualties"]


def publish_accidents(raw_df: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the cleaned accidents and an audit of duplicate rows and unparseable values."""
    cleaned_df = out.write_table(ACCIDENTS_TABLE, accidents.clean_accidents(raw_df))
    out.write_json(
        AUDIT_TABLE,
        collect_single_record(cleaned_df.agg(*accidents.cleaning_metrics())),
    )
    return cleaned_df.drop("copies")


def publish_accident_report(
    raw_df: DataFrame, out: OutputFolder, year: int = accidents.REPORT_YEAR
) -> DataFrame:
    """Write a year's indicators overall, by month and by state, and return them as one table."""
    report = materialize(
        accidents.accident_indicators(accidents.clean_accidents(raw_df), year)
    )

    def write_report_table(name: str) -> None:
        level, dimension_cols = _REPORT_TABLES[name]
        table = report.filter(F.col("level") == level).select(
            *dimension_cols, *_MEASURES
        )
        out.write_csv(name, table, table.columns)

    run_concurrently(
        out.spark, *(partial(write_report_table, name) for name in _REPORT_TABLES)
    )
    return report
