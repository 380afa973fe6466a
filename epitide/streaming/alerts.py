"""Raise an alert for each district and week whose report count exceeds its epidemic threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.periods import WEEKS_PER_YEAR
from epitide.operators.channel import channel_zones
from epitide.operators.counts import DISTRICT_KEYS, drop_null_keys
from epitide.operators.relational import get_latest_rows, first_rows_over_limit
from epitide.operators.series import consecutive_run_id
from epitide.runtime import materialize
from epitide.sources.batches import KeyedTable, RangePartitioning
from epitide.sources.outputs import OutputFolder
from epitide.streaming.ingest import ingest_deduplicated
from epitide.streaming.progress import run_available_now
from epitide.study import DEFAULT_STUDY, Study

ALERT_COLUMNS = {
    "geo_code": "string",
    "week": "int",
    "cases": "bigint",
    "threshold": "bigint",
    "trigger_report_id": "bigint",
    "alert_date": "date",
    "streak": "int",
}

_DISTRICT_WEEK_KEYS = ["geo_code", "week"]
_REPORT_ORDER = ["reported_at", "report_id"]


def epidemic_thresholds(archive: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the upper quartile per district and week as ``threshold``, where it is positive."""
    channel = channel_zones(archive, DISTRICT_KEYS, study)
    return channel.filter(F.col("p75") > 0).select(
        *_DISTRICT_WEEK_KEYS, F.col("p75").alias("threshold")
    )


def detect_alerts(reports: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the district-weeks over their threshold, each with the first report to exceed it."""
    limits = thresholds.withColumnRenamed("threshold", "limit")
    return first_rows_over_limit(
        reports, _DISTRICT_WEEK_KEYS, _REPORT_ORDER, limits
    ).select(
        *_DISTRICT_WEEK_KEYS,
        F.col("group_rows").alias("cases"),
        F.col("limit").alias("threshold"),
        F.col("report_id").alias("trigger_report_id"),
        F.col("reported_at").cast("date").alias("alert_date"),
    )


def with_streaks(alerts: DataFrame) -> DataFrame:
    """Add ``streak``, the number of consecutive alert weeks up to and including each alert."""
    run_window = Window.partitionBy(*DISTRICT_KEYS, "run").orderBy("week")
    runs = alerts.withColumn("run", consecutive_run_id(DISTRICT_KEYS, "week"))
    return runs.withColumn("streak", F.row_number().over(run_window)).drop("run")


def follow_district_alerts(
    reports: DataFrame,
    archive: DataFrame,
    output: OutputFolder,
    study: Study = DEFAULT_STUDY,
) -> KeyedTable:
    """Maintain one current row per alert in the new season from a stream of cleaned reports.

    A late report can change a week's triggering report or merge two streaks. Each micro-batch
    therefore recomputes the affected weeks from a table of reports partitioned by week, and
    recalculates the streaks of the affected districts. Keeping those reports in streaming state
    would skew an entire outbreak into a single task.
    """
    alerts_table = KeyedTable(
        output.spark,
        output.location("district_alerts"),
        ALERT_COLUMNS,
        _DISTRICT_WEEK_KEYS,
    )
    thresholds = output.write_table_once(
        "archive_thresholds", epidemic_thresholds(archive, study)
    )
    ingested_table = ingest_deduplicated(reports, output)
    in_season = (F.col("year") == study.last_year + 1) & (
        F.col("week") <= WEEKS_PER_YEAR
    )
    season_reports = drop_null_keys(
        ingested_table.read_inserts(), DISTRICT_KEYS
    ).filter(in_season)
    season_reports = season_reports.select(*_DISTRICT_WEEK_KEYS, *_REPORT_ORDER)
    reports_table = KeyedTable(
        output.spark,
        output.location("district_filings"),
        dict(season_reports.dtypes),
        key=["week", "report_id"],
        ranges=RangePartitioning("week"),
        insert_only=True,
    )

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        reports_table.insert_new(batch_df)
        affected_keys = materialize(batch_df.select(*_DISTRICT_WEEK_KEYS).distinct())
        alerts = detect_alerts(reports_table.read(only=affected_keys), thresholds)
        existing_alerts = alerts_table.read(
            only=affected_keys.select(*DISTRICT_KEYS).distinct()
        ).drop("streak")
        # Reports are append-only, so the row with the most cases for a week is the latest.
        latest_alerts = get_latest_rows(
            alerts.unionByName(existing_alerts), _DISTRICT_WEEK_KEYS, ["cases"]
        )
        alerts_table.upsert(with_streaks(latest_alerts))

    writer = season_reports.writeStream.foreachBatch(upsert_alerts)
    run_available_now(
        writer, output, "district_alerts", ingested_table, reports_table, alerts_table
    )
    return alerts_table
