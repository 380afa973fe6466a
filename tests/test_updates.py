"""Tests that new cases, corrections and fact CSVs propagate to the star schema and all jobs."""

import gzip
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from epitide import cli, schemas
from epitide.plans import season, updates
from epitide.sources.outputs import IncompleteOutputError, OutputFolder
from epitide.sources.readers import read_exact_csv
from tests.support import (
    DEFAULT_CASE,
    assert_tables_equal,
    run_duckdb_query,
    make_correction,
    create_data_dir,
    append_input_file,
    create_fact_df,
    make_notification,
    make_report,
    rows_of,
)


def test_loaded_export_is_included_in_decision_report(out, tmp_path):
    def run_cli(*args):
        assert cli.main([*map(str, args), "--folder", out.path]) == 0

    append_input_file(tmp_path, "notifications", [make_notification()])
    append_input_file(
        tmp_path, "weekly_feed", [make_report(1, 1, year=2024, region="ESTE")]
    )
    (tmp_path / "inbox").mkdir()
    lines = [DEFAULT_CASE, *[make_notification(region="SUR").values()] * 2]
    (tmp_path / "inbox" / "a.csv").write_text("\n".join(map(";".join, lines)))
    run_cli("etl", "--input", tmp_path / "notifications.parquet")
    run_cli("load-exports", "--input", tmp_path / "inbox")
    run_cli("refresh", "--reports", tmp_path / "weekly_feed.parquet")
    run_cli("decision-report")
    assert out.read_json("decision_report")["top_regions"] == ["SUR", "ESTE", "NORTE"]
    assert out.read_json("cases_by_source") == {"archive": 1, "export": 2, "feed": 1}
    run_cli("plan", "cases_by_year", "--input", out.path)
    assert pd.read_parquet(out.location("results/cases_by_year")).cases.tolist() == [4]


def test_refresh_updates_published_cases_and_recovers_from_interruption(
    spark, out, tmp_path, monkeypatch
):
    def refresh():
        fact_df = updates.star_schema_refresh(spark, data_dir, out.path)
        return rows_of(fact_df.select("source", "report_id", "week"))

    def list_archive_files():
        return sorted(Path(out.location("fact/source=archive")).rglob("*.parquet"))

    def write_then_interrupt(folder, *args, **kwargs):
        original_write(folder, *args, **kwargs)
        raise InterruptedError("stopped by the test")

    reports = [make_report(1, 1, week=1), make_report(2, 1, week=2)]
    original_write = OutputFolder.write_table
    data_dir = create_data_dir(
        tmp_path, notifications=[make_notification()] * 2, weekly_feed=reports
    )
    archive_rows = [("archive", None, 7)] * 2
    assert refresh() == [*archive_rows, ("feed", 1, 1), ("feed", 2, 2)]
    original_files = list_archive_files()

    corrections = [
        make_correction(1, 1, 5, week=3, region="SUR"),
        make_correction(2, 2, 5, "WITHDRAW"),
    ]
    append_input_file(tmp_path, "feed_corrections", corrections)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "write_table", write_then_interrupt)
        refresh()
    with pytest.raises(IncompleteOutputError):
        out.read_fact()
    assert refresh() == [*archive_rows, ("feed", 1, 3)]
    assert list_archive_files() == original_files
    assert pd.read_csv(out.location("dim_time.csv")).period_key.tolist() == [
        "2024-W07",
        "2025-W03",
    ]
    assert pd.read_csv(out.location("cases_by_region.csv")).cases.tolist() == [2, 1]
    assert out.read_json("kpis")["total_cases"] == 3


def test_bulletin_includes_only_records_before_bulletin_date(spark, tmp_path):
    # 5 March and 2 April 2025 are Wednesdays. The third report's correction predates the report.
    reports = [make_report(1, 4), make_report(2, 5), make_report(2, 5)]
    reports += [{**make_report(3, 1), "reported_at": datetime(2025, 6, 1)}]
    corrections = [
        make_correction(1, 1, 1, disease="GRAVE"),
        make_correction(2, 1, 2, "WITHDRAW"),
    ]
    corrections += [
        make_correction(4, 2, 3, geo_code=None),
        make_correction(3, 2, 3, "WITHDRAW"),
    ]
    corrections += [make_correction(5, 3, 3, week=99)]
    data_dir = create_data_dir(
        tmp_path, weekly_feed=reports, feed_corrections=corrections
    )
    dates = [date(2025, 3, 5), date(2025, 3, 12), date(2025, 4, 2), date(2025, 4, 9)]
    revisions_df = season.bulletin_revisions(spark, data_dir).drop("year", "week")
    assert revisions_df.sort("geo_code", "bulletin_date").collect() == [
        (None, dates[3], 1, 0, 1, None),
        ("010101", dates[0], 1, 0, 1, dates[1]),
        ("010101", dates[1], 2, 0, 1, dates[2]),
        ("010101", dates[2], 2, 1, 0, dates[3]),
        ("010101", dates[3], 0, 0, -2, None),
    ]


def test_fact_csv_columns_are_resolved_from_each_file_header(spark, out):
    # Synthetic names that a naive CSV reader would corrupt.
    names = [None, "", "\tA", 'B,"C"', "D\nE", "Ñ", "\0", "#F", "\\"]
    fact_df = create_fact_df(
        spark, [make_notification(region=name, age=7, age_unit="D") for name in names]
    )
    spanish_headers = {
        column: alias for alias, column in schemas.HEADER_ALIASES.items()
    }
    out.write_csv("ours", fact_df, ["region"])
    out.write_csv(
        "_theirs",
        fact_df[fact_df.columns[::-1]].withColumnsRenamed(spanish_headers),
        ["ano"],
    )
    external_csv = "﻿".encode() + Path(out.location("_theirs.csv")).read_bytes()
    Path(out.location("theirs.csv.gz")).write_bytes(gzip.compress(external_csv))
    assert_tables_equal(
        read_exact_csv(spark, out.path, schemas.FACT_SCHEMA), fact_df.union(fact_df)
    )

    out.write_csv("short", fact_df.drop("week"), ["region"])
    with pytest.raises(schemas.MissingColumnsError, match="short.csv: week"):
        read_exact_csv(spark, out.path, schemas.FACT_SCHEMA)


def read_csv_as_small_and_large(spark, path, monkeypatch):
    session = spark.newSession()
    schema = {"region": "string", "district": "string"}
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    unsplit_df = read_exact_csv(session, str(path), schema)
    monkeypatch.setattr("epitide.sources.readers.LARGE_CSV_BYTES", 1_024, raising=False)
    return unsplit_df, read_exact_csv(session, str(path), schema)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_file_is_split_across_partitions(
    spark, tmp_path, monkeypatch, line_end
):
    # Synthetic names that a naive CSV reader would corrupt.
    names = ["", '""', "\tA ", '"B,""C"""', 'D"E', ' "G', "Ñ", "\0", "#F", "\\", "007"]
    lines = [f"{name},{week},{name}" for week in range(50) for name in names]
    path = tmp_path / "año [1] 5%+.csv"
    path.write_bytes(
        line_end.join(["region,week,district", "", "SHORT", *lines]).encode()
    )
    unsplit_df, split_df = read_csv_as_small_and_large(spark, tmp_path, monkeypatch)

    assert split_df.rdd.getNumPartitions() >= path.stat().st_size / 1_024 > 4
    assert split_df.count() == len(lines) + 1
    assert_tables_equal(split_df, unsplit_df)


def test_split_csv_preserves_nul_characters_in_quoted_fields(
    spark, tmp_path, monkeypatch
):
    # Synthetic names, deliberately corrupted with NUL characters.
    names = ["\0", "A,\0B", "C\0", 'D\0"E'] * 100
    escaped_names = [name.replace('"', '""') for name in names]
    lines = ["region,district", *(f'"{name}","{name}"' for name in escaped_names)]
    (tmp_path / "places.csv").write_text("\n".join(lines))
    unsplit_df, split_df = read_csv_as_small_and_large(spark, tmp_path, monkeypatch)

    assert split_df.rdd.getNumPartitions() > 1
    assert sorted(rows_of(split_df)) == sorted((name, name) for name in names)
    assert_tables_equal(split_df, unsplit_df)


# Synthetic records that splitting on line boundaries could corrupt.
@pytest.mark.parametrize(
    "record",
    ['"A\nB,1,C\nD",1,E', '"A\rB",1,C', "A\rB,1,C", "A,1,B\r", 'A",1,"B\nC"', "  "],
)
def test_only_files_with_one_record_per_line_are_split(
    spark, tmp_path, monkeypatch, record
):
    plain_csv = "region,week,district\n" + "NORTE,1,CENTRO\n" * 200
    (tmp_path / "plain.csv").write_bytes(plain_csv.encode())
    (tmp_path / "odd.csv").write_bytes(f"{plain_csv}{record}\n".encode())
    unsplit_df, split_df = read_csv_as_small_and_large(spark, tmp_path, monkeypatch)

    assert (unsplit_df.rdd.getNumPartitions(), split_df.rdd.getNumPartitions()) == (
        2,
        4,
    )
    assert_tables_equal(split_df, unsplit_df)


def test_job_accepts_fact_csv_cli_option(spark, out, tmp_path):
    create_fact_df(spark, [make_notification(age=None)]).toPandas().to_csv(
        tmp_path / "fact.csv"
    )
    argv = [
        "decision-report",
        "--fact-csv",
        str(tmp_path / "fact.csv"),
        "--folder",
        out.path,
    ]
    assert cli.main(argv) == 0
    assert out.read_json("decision_report")["top_regions"] == ["NORTE"]


def split_by_output_name(overview_df):
    return dict(
        list(overview_df.toPandas().sort_values("entry").groupby("output_name"))
    )


def test_fact_csv_export_limits_rows_per_file(spark, small_dir, out, monkeypatch):
    monkeypatch.setattr("epitide.sources.outputs.CSV_FILE_ROWS", 1_000)
    updates.fact_csv_jobs_run(spark, small_dir, out.path)
    row_counts = [
        len(pd.read_csv(part_file))
        for part_file in Path(out.location("fact.csv")).glob("part-*")
    ]
    assert max(row_counts) == 1_000
    assert sum(row_counts) == run_duckdb_query("case_fact", small_dir).num_rows
