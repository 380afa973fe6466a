"""Tests that streams match a full recompute regardless of batching, duplicates and restarts."""

import os
import shutil
from datetime import datetime

import pytest

from epitide.plans import season
from epitide.plans.catalog import PLANS
from epitide.plans.folders import OtherStudyError
from epitide.schemas import MissingColumnsError
from epitide.sources.outputs import IncompleteOutputError
from epitide.study import Study
from tests import odd_rows
from tests.support import (
    make_correction,
    create_data_dir,
    append_input_file,
    create_input_df,
    make_notification,
    make_report,
    rows_of,
)

# Plans in the same group share an output folder.
SHARED_OUTPUT_GROUPS = [
    [
        "stream_case_ingest",
        "stream_weekly_alerts",
        "stream_late_reports",
        "stream_risk_ranking",
    ],
    ["stream_district_alerts", "dim_geography_merge"],
    ["feed_corrections_merge", "summary_incremental_refresh"],
]


def test_summary_refresh_raises_if_reports_table_was_reset(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, weekly_feed=[make_report(1, 1)])
    season.summary_incremental_refresh(spark, data_dir, str(tmp_path / "out"))
    ignore_reports = shutil.ignore_patterns("current_reports")
    shutil.copytree(tmp_path / "out", tmp_path / "copy", ignore=ignore_reports)
    with pytest.raises(IncompleteOutputError, match="lost"):
        season.summary_incremental_refresh(spark, data_dir, str(tmp_path / "copy"))


def test_invalid_reports_are_quarantined_once(spark, tmp_path, out):
    for _ in range(2):
        append_input_file(
            tmp_path,
            "weekly_feed",
            [make_report(1, 1), *[make_report(2, 1, week="x")] * 2],
        )
        assert season.stream_case_ingest(spark, str(tmp_path), out.path).count() == 1
    quarantined_df = spark.read.parquet(out.location("quarantined_reports/changes"))
    assert rows_of(quarantined_df["report_id", "week", "reason"]) == [
        (2, "x", "week_unreadable")
    ]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, out):
    append_input_file(tmp_path, "weekly_feed", [make_report(1, 1)])
    season.stream_case_ingest(spark, str(tmp_path), out.path)
    append_input_file(tmp_path, "weekly_feed", [make_report(2, 1)])
    os.utime(tmp_path / "weekly_feed.parquet" / "1.parquet", (10**9, 10**9))
    assert season.stream_case_ingest(spark, str(tmp_path), out.path).count() == 2


def test_reusing_output_folder_for_different_season_raises(spark, tmp_path, out):
    append_input_file(tmp_path, "weekly_feed", [make_report(1, 1)])
    season.stream_case_ingest(spark, str(tmp_path), out.path)
    with pytest.raises(OtherStudyError):
        season.stream_case_ingest(spark, str(tmp_path), out.path, Study(last_year=2025))


def test_feed_missing_required_column_raises(spark, tmp_path):
    feed_df = create_input_df(
        spark, "weekly_feed", [make_report(1, 1)]
    ).withColumnRenamed("week", "semana")
    feed_df.write.parquet(str(tmp_path / "weekly_feed.parquet"))
    with pytest.raises(MissingColumnsError, match="week$"):
        season.stream_case_ingest(spark, str(tmp_path))


def test_late_reports_update_trigger_report_and_merge_streaks(spark, tmp_path, out):
    def refresh_alerts():
        alerts_df = season.stream_district_alerts(spark, data_dir, out.path)
        return rows_of(alerts_df.select("week", "cases", "trigger_report_id", "streak"))

    data_dir = create_data_dir(
        tmp_path, weekly_feed=[make_report(1, 9, week=1), make_report(2, 9, week=3)]
    )
    assert refresh_alerts() == [(1, 1, 1, 1), (3, 1, 2, 1)]
    # These notifications would raise the alert thresholds if the archive were re-read.
    append_input_file(
        tmp_path,
        "notifications",
        [make_notification(year=y, week=1) for y in range(2015, 2023)],
    )
    append_input_file(
        tmp_path, "weekly_feed", [make_report(3, 2, week=1), make_report(4, 9, week=2)]
    )
    assert refresh_alerts() == [(1, 2, 3, 1), (2, 1, 4, 2), (3, 1, 2, 3)]


def test_summary_applies_corrections_without_rereading_archive(spark, tmp_path, out):
    def refresh_summary():
        summary_df = season.summary_incremental_refresh(spark, data_dir, out.path)
        return rows_of(summary_df.select("year", "week", "cases", "feed_cases"))

    reports = [make_report(1, 1, year=2024, week=7), make_report(2, 1, week=2)]
    data_dir = create_data_dir(
        tmp_path, notifications=[make_notification()], weekly_feed=reports
    )
    assert refresh_summary() == [(2024, 7, 2, 1), (2025, 2, 1, 1)]

    append_input_file(tmp_path, "notifications", [make_notification(year=2001)])
    corrections = [
        make_correction(1, 1, 5, week=3),
        make_correction(2, 2, 5, "WITHDRAW"),
    ]
    append_input_file(tmp_path, "feed_corrections", corrections)
    assert refresh_summary() == [(2024, 7, 1, 0), (2025, 3, 1, 1)]
    append_input_file(
        tmp_path,
        "feed_corrections",
        [make_correction(3, 1, 4, week=9), make_correction(4, 2, 4)],
    )
    assert refresh_summary() == [(2024, 7, 1, 0), (2025, 3, 1, 1)]


def test_ranking_is_available_before_first_report(spark, tmp_path):
    append_input_file(tmp_path, "notifications", [make_notification()])
    (tmp_path / "weekly_feed.parquet").mkdir()
    ranking_df = season.stream_risk_ranking(spark, str(tmp_path))
    assert rows_of(ranking_df.select("region", "current_cases", "total_cases")) == [
        ("NORTE", 0, 1)
    ]


def test_triage_reuses_model_and_appends_each_visit_once(spark, tmp_path, out):
    visits = odd_rows.tables()["clinic_visits"]
    append_input_file(tmp_path, "clinic_visits", visits)
    first_run = rows_of(PLANS["stream_triage"](spark, str(tmp_path), out.path))
    new_visits = [
        {**row, "visit_id": row["visit_id"] + 1000, "adverse_outcome": 1}
        for row in visits
    ]
    append_input_file(tmp_path, "clinic_visits", new_visits)
    second_run = rows_of(PLANS["stream_triage"](spark, str(tmp_path), out.path))
    assert sorted(second_run) == sorted(
        [*first_run, *((visit_id + 1000, *rest) for visit_id, *rest in first_run)]
    )


def test_triage_trains_once_training_data_is_available(spark, tmp_path, out):
    def score_visits(id_offset, years):
        visit = {"patient_id": 1, "adverse_outcome": 1}
        visits = [
            {**visit, "visit_id": id_offset + y, "seen_at": datetime(y, 1, 1)}
            for y in years
        ]
        append_input_file(tmp_path, "clinic_visits", visits)
        return rows_of(
            PLANS["stream_triage"](spark, str(tmp_path), out.path).select("risk")
        )

    assert score_visits(0, [2024]) == [(None,)]
    assert spark.read.parquet(out.location("pending_visits/changes")).count() == 1
    assert score_visits(100, [2022, 2024]) == [(1.0,), (1.0,)]


def test_pending_visits_are_scored_after_source_files_are_deleted(spark, tmp_path, out):
    for year in (2024, 2022):
        visit = {"visit_id": year, "patient_id": 1, "seen_at": datetime(year, 1, 1)}
        for file in tmp_path.glob("clinic_visits.parquet/*"):
            file.unlink()
        append_input_file(tmp_path, "clinic_visits", [{**visit, "adverse_outcome": 1}])
        triaged_df = PLANS["stream_triage"](spark, str(tmp_path), out.path)
    assert rows_of(triaged_df) == [(2024, 1, 1.0, "high")]
