"""Plans that run the jobs on all loaded cases or on a CSV export instead of the raw archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitide import schemas
from epitide.jobs import reports, stages
from epitide.jobs.climate_load import publish_climate_panel
from epitide.jobs.refresh import refresh_star_schema
from epitide.plans.folders import cases, outputs, open_incremental_output, table
from epitide.runtime import run_concurrently
from epitide.sources.readers import read_exact_csv, resolve_table_path
from epitide.study import DEFAULT_STUDY, Study

_INCREMENTAL_INPUTS = ("export_lines", "weekly_feed", "feed_corrections")


def star_schema_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Add export files and corrected reports to the star schema and return the full fact table."""
    out = open_incremental_output(spark, output_dir, study)
    stages.run_stages(
        resolve_table_path(spark, data_dir, "notifications"), out, study, stages.ETL
    )
    return refresh_star_schema(
        out, *(table(spark, data_dir, name) for name in _INCREMENTAL_INPUTS), study
    )


def updated_data_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    current_year: int | None = None,
) -> DataFrame:
    """Refresh the star schema and rerun all three jobs, by default for the new season."""
    out = open_incremental_output(spark, output_dir, study)
    run_concurrently(
        spark,
        partial(star_schema_refresh, spark, data_dir, out.path, study),
        partial(publish_climate_panel, table(spark, data_dir, "climate_monthly"), out),
    )
    current_study = study.moved_to(current_year or study.last_year + 1)
    reports.publish_reports(out.read_fact(), out, current_study, climate_study=study)
    return reports.read_overview(out)


def fact_csv_jobs_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Export the fact and climate tables to CSV, then run all three jobs from only those files."""
    out = outputs(spark, output_dir)

    def round_trip_csv(name: str, df: DataFrame, schema: dict[str, str]) -> DataFrame:
        out.write_csv_parts(name, df.select(*schema))
        return read_exact_csv(spark, out.location(f"{name}.csv"), schema)

    climate = table(spark, data_dir, "climate_monthly")
    fact, _ = run_concurrently(
        spark,
        lambda: round_trip_csv(
            "fact", cases(spark, data_dir, study), schemas.FACT_SCHEMA
        ),
        lambda: publish_climate_panel(
            round_trip_csv("climate", climate, schemas.CLIMATE_SCHEMA), out
        ),
    )
    reports.publish_reports(fact, out, study)
    return reports.read_overview(out)
