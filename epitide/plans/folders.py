"""Helpers that load plan inputs from a data directory and resolve output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitide import schemas
from epitide.operators.cleaning import build_fact
from epitide.operators.climate import build_climate_panel
from epitide.operators.counts import materialize_aggregate, filter_years
from epitide.runtime import new_temp_path
from epitide.sources import files, readers
from epitide.sources.outputs import FACT_TABLE, OutputFolder
from epitide.study import Study

INPUT_TABLES = {
    "notifications": schemas.NOTIFICATION_SCHEMA,
    "export_lines": schemas.EXPORT_LINE_SCHEMA,
    "weekly_feed": schemas.FEED_SCHEMA,
    "feed_corrections": schemas.CORRECTION_SCHEMA,
    "climate_monthly": schemas.CLIMATE_SCHEMA,
    "clinic_visits": schemas.VISIT_SCHEMA,
    "road_accidents": schemas.ACCIDENT_SCHEMA,
}


class OtherStudyError(ValueError):
    """Raised when an output folder holds incremental state from a different study."""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    path = readers.resolve_table_path(spark, data_dir, name)
    if name == "notifications":
        return readers.read_notifications(spark, path)
    return readers.read_with_schema(spark, path, INPUT_TABLES[name])


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    path = f"{data_dir}/{name}.parquet"
    readers.require_stream_columns(spark, path, INPUT_TABLES[name])
    return readers.read_stream(spark, path, INPUT_TABLES[name])


def _find_published_output(spark: SparkSession, data_dir: str) -> OutputFolder | None:
    """Return ``data_dir`` as an output folder if it has a fact table but no raw notifications."""
    folder = OutputFolder(spark, data_dir)
    raw_path = readers.resolve_table_path(spark, data_dir, "notifications")
    is_published = not files.exists(spark, raw_path) and files.exists(
        spark, folder.location(FACT_TABLE)
    )
    return folder if is_published else None


def load_archive(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Load the archived fact rows, for plans that add the new season's reports themselves."""
    if published := _find_published_output(spark, data_dir):
        return filter_years(published.read_archive(), study.years)
    return build_fact(table(spark, data_dir, "notifications"), study)


def cases(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Load cleaned notifications, or the stored fact table if ``data_dir`` is an ETL output."""
    if published := _find_published_output(spark, data_dir):
        return filter_years(published.read_fact(), study.years)
    return build_fact(table(spark, data_dir, "notifications"), study)


def load_regional_weekly_counts(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    """Aggregate cases by region and week, materialized for plans that read the counts twice."""
    return materialize_aggregate(
        cases(spark, data_dir, study), "region", "year", "week"
    )


def load_climate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the climate readings as one row per region and month."""
    return build_climate_panel(table(spark, data_dir, "climate_monthly"))


def outputs(spark: SparkSession, output_dir: str | None) -> OutputFolder:
    """Return the given output folder, defaulting to a new temporary one in shared storage."""
    return OutputFolder(spark, output_dir or new_temp_path(spark, "outputs"))


def open_incremental_output(
    spark: SparkSession, output_dir: str | None, study: Study
) -> OutputFolder:
    """Open an output folder for incremental runs, which must all use the same study."""
    out = outputs(spark, output_dir)
    expected = {"study": repr(study)}
    stored = out.read_json("running_study")
    if stored is None:
        out.write_json("running_study", expected)
    elif stored != expected:
        raise OtherStudyError(
            f"{out.path} follows {stored['study']}; use another folder"
        )
    return out
