"""Plans that load raw notifications and export files into the star schema and audit the load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitide.jobs import stages, star_schema
from epitide.jobs.export_load import ExportLoader
from epitide.operators import dimensions, exports, quality
from epitide.operators.counts import materialize_aggregate
from epitide.plans.folders import cases, outputs, table
from epitide.runtime import run_concurrently
from epitide.schemas import PLACE_COLUMNS
from epitide.sources.outputs import FACT_TABLE
from epitide.sources.readers import resolve_table_path
from epitide.study import DEFAULT_STUDY, Study


def star_schema_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the fact table, dimensions, summaries and indicators; return the summaries."""
    out = outputs(spark, output_dir)
    star_schema.publish_star_schema(table(spark, data_dir, "notifications"), out, study)
    return star_schema.read_summaries(out)


def etl_then_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the ETL stage, resume with the weekly forecast, and list the outputs of both stages."""
    out = outputs(spark, output_dir)
    source_path = resolve_table_path(spark, data_dir, "notifications")
    stages.run_stages(source_path, out, study, stop_after=stages.ETL)
    stages.run_stages(source_path, out, study)
    return stages.audit_outputs(out)


def case_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the fact table for downstream jobs, with one cleaned row per valid notification."""
    notifications = table(spark, data_dir, "notifications")
    return star_schema.publish_fact(notifications, outputs(spark, output_dir), study)


def case_fact_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the fact table as CSV files, for dashboard tools that cannot read Parquet."""
    return outputs(spark, output_dir).write_csv_parts(
        FACT_TABLE, cases(spark, data_dir, study)
    )


def dim_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the time dimension, with one row per epidemiological week that has cases."""
    fact = cases(spark, data_dir, study)
    return star_schema.publish_time_dimension(fact, outputs(spark, output_dir))


def dim_geography(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the geography dimension, with each distinct combination of place names and code."""
    place_counts = materialize_aggregate(cases(spark, data_dir, study), *PLACE_COLUMNS)
    return star_schema.publish_geography_dimension(
        place_counts, outputs(spark, output_dir)
    )


def geography_conformed(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select one canonical spelling per district code so that joins never duplicate cases."""
    return dimensions.build_conformed_geography(cases(spark, data_dir, study))


def star_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Query the stored star schema for two recent years, grouped by province and severity."""
    out = outputs(spark, output_dir)
    fact = out.write_fact(cases(spark, data_dir, study))
    run_concurrently(
        spark,
        partial(star_schema.publish_time_dimension, fact, out),
        partial(star_schema.publish_conformed_geography, fact, out),
    )
    group_keys = ["region", "province", "year", "severity"]
    return star_schema.query_star_schema(out, group_keys, study.recent_years)


def load_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reconcile the load, counting each notification as accepted or rejected for one reason."""
    return quality.load_audit(table(spark, data_dir, "notifications"), study)


def office_quality_profile(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cases with missing, malformed or conflicting fields per reporting office and year."""
    return quality.office_quality(cases(spark, data_dir, study))


def export_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Load valid cases from each export file exactly once and quarantine invalid rows."""
    loader = ExportLoader(outputs(spark, output_dir), study)
    loader.load(table(spark, data_dir, "export_lines"))
    return loader.cases()


def export_file_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Validate each export file's header and lines, and count the cases it would load."""
    lines = exports.attach_layouts(table(spark, data_dir, "export_lines"))
    return exports.audit_exports(lines, study)
