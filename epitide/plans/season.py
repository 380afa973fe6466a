"""Plans that maintain the new season's tables from reports received after the archive cutoff.

Rerun a plan with the same ``output_dir`` to process only the files added since the last run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitide.jobs import weekly_forecast
from epitide.models.training import has_model
from epitide.operators.counts import aggregate_fact
from epitide.operators.delays import nowcast
from epitide.operators.revisions import bulletin_history
from epitide.plans.folders import (
    load_archive,
    outputs,
    open_incremental_output,
    stream,
    table,
)
from epitide.sources.batches import KeyedTable
from epitide.sources.outputs import OutputFolder
from epitide.streaming import alerts, bulletin, corrections, geography, ingest
from epitide.study import DEFAULT_STUDY, Study


def _read_report_stream(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return ingest.clean_reports(
        stream(spark, data_dir, "weekly_feed"), study.next_season()
    )


def _read_deduplicated_reports(
    spark: SparkSession, data_dir: str, study: Study, *columns: str
) -> DataFrame:
    """Batch-read ``columns`` from all valid reports, dropping duplicate reports."""
    reports = ingest.clean_reports(
        table(spark, data_dir, "weekly_feed"), study.next_season()
    )
    return reports.select("report_id", *columns).distinct().drop("report_id")


def _corrected_reports(data_dir: str, out: OutputFolder, study: Study) -> KeyedTable:
    feed, changes = (
        stream(out.spark, data_dir, name)
        for name in ("weekly_feed", "feed_corrections")
    )
    return corrections.stream_corrections(feed, changes, out, study.next_season())


def stream_case_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Clean incoming reports, store each exactly once, and quarantine the invalid ones."""
    feed = stream(spark, data_dir, "weekly_feed")
    out = open_incremental_output(spark, output_dir, study)
    reports, _ = ingest.ingest_reports(feed, out, study.next_season())
    return reports.read().drop("reported_at")


def stream_weekly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Maintain the national case count and alert zone for each week of the new season."""
    reports = _read_report_stream(spark, data_dir, study)
    out = open_incremental_output(spark, output_dir, study)
    archive = load_archive(spark, data_dir, study)
    return bulletin.stream_weekly_zones(reports, archive, out, study).read()


def stream_district_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Maintain one alert per district and week whose case count exceeds its epidemic threshold."""
    reports = _read_report_stream(spark, data_dir, study)
    out = open_incremental_output(spark, output_dir, study)
    archive = load_archive(spark, data_dir, study)
    return alerts.follow_district_alerts(reports, archive, out, study).read()


def stream_late_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count the reports received before and after the bulletin cutoff, per region and week."""
    reports = _read_report_stream(spark, data_dir, study)
    out = open_incremental_output(spark, output_dir, study)
    return bulletin.stream_reporting_delays(reports, out).read()


def stream_risk_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Update the regional risk ranking as the new season's reports arrive."""
    reports = _read_report_stream(spark, data_dir, study)
    out = open_incremental_output(spark, output_dir, study)
    archive = load_archive(spark, data_dir, study)
    return bulletin.follow_risk_ranking(reports, archive, out, study).read()


def feed_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Merge amendments and withdrawals to maintain the latest version of each report."""
    reports = _corrected_reports(
        data_dir, open_incremental_output(spark, output_dir, study), study
    )
    return reports.read().drop("corrected_at")


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Incrementally refresh case counts per district and week without rescanning the archive."""
    out = open_incremental_output(spark, output_dir, study)
    summary = corrections.district_week_summary_table(
        out, load_archive(spark, data_dir, study)
    )
    corrections.refresh_summary(summary, _corrected_reports(data_dir, out, study))
    return summary.read()


def bulletin_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the revision history of the weekly bulletin counts for each district and week."""
    reports, changes = (
        table(spark, data_dir, name) for name in ("weekly_feed", "feed_corrections")
    )
    history = bulletin_history(reports, changes, study.next_season())
    return outputs(spark, output_dir).write_table("bulletin_revisions", history)


def dim_geography_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Upsert new and renamed districts from incoming reports into the geography dimension."""
    reports = _read_report_stream(spark, data_dir, study)
    out = open_incremental_output(spark, output_dir, study)
    geography_dim = geography.stream_geography(
        reports, load_archive(spark, data_dir, study), out
    )
    return geography_dim.read().drop("reported_at")


def weekly_forecast_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast each week of the new season with the saved model, training it first if missing."""
    out = open_incremental_output(spark, output_dir, study)
    season = study.next_season()
    weekly_counts = aggregate_fact(load_archive(spark, data_dir, study), "year", "week")
    weekly_counts = out.write_table_once("archive_weeks", weekly_counts)
    if not has_model(out, weekly_forecast.MODEL_NAME):
        weekly_forecast.publish_weekly_model(weekly_counts, out, study)
    reports = _read_deduplicated_reports(spark, data_dir, study, *weekly_counts.columns)
    return weekly_forecast.publish_season_forecast(
        weekly_counts.union(reports), out, season
    )


def weekly_nowcast(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    as_of: date | None = None,
) -> DataFrame:
    """Estimate final counts for partially reported weeks; ``as_of`` defaults to year end."""
    year = study.last_year + 1
    required_columns = ("region", "year", "week", "reported_at", "cases")
    reports = _read_deduplicated_reports(spark, data_dir, study, *required_columns)
    return nowcast(reports.filter(reports["year"] == year), as_of or date(year, 12, 31))
