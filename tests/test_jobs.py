"""Test batch job outputs and rerun behaviour."""

from pathlib import Path

import pandas as pd
import pytest

from epitide import cli
from epitide.jobs import stages, star_schema, weekly_forecast
from epitide.operators import exports
from epitide.plans.catalog import PLANS
from tests.support import (
    DEFAULT_CASE,
    assert_tables_equal,
    run_duckdb_query,
    create_fact_df,
    make_notification,
    rows_of,
)

HEADER = ";".join(DEFAULT_CASE)
RECORD = ";".join(DEFAULT_CASE.values())


@pytest.fixture
def run(out):
    return lambda *args: cli.main([*map(str, args), "--folder", out.path])


def test_cli_rejects_invalid_input_with_error_message(run, out, tmp_path, capsys):
    (tmp_path / "cases.csv").write_text("region;year\nSUR;2024\n")
    assert run("etl", "--input", tmp_path / "cases.csv") == 1
    assert "week" in capsys.readouterr().err
    assert run("etl", "--input", tmp_path / "nowhere.csv") == 1
    assert "does not exist" in capsys.readouterr().err
    assert run("weekly-forecast") == 1
    assert "missing or half-written" in capsys.readouterr().err
    assert not Path(out.path).exists()


def test_cli_runs_plan_with_custom_year_range(run, out, small_dir, capsys):
    assert run("plan", "cases_by_year", "--input", small_dir, "--first-year", 2023) == 0
    assert sorted(pd.read_parquet(out.location("results/cases_by_year")).year) == [
        2023,
        2024,
    ]
    assert cli.main(["plans"]) == 0
    assert "Count cases per sex." in capsys.readouterr().out


def test_decision_report_ignores_cases_after_last_year(run, spark, out):
    later_case = make_notification(year=2024, week=30, region="SUR", age=70)
    out.write_fact(
        create_fact_df(spark, [make_notification(year=2022), later_case, later_case])
    )
    run("decision-report", "--last-year", 2022)
    report = out.read_json("decision_report")
    assert [report[name] for name in ("top_regions", "age_18_44_pct")] == [
        ["NORTE"],
        100,
    ]


def test_decision_report_returns_one_row_for_empty_input(spark, empty_dir):
    assert rows_of(PLANS["decision_report_job"](spark, empty_dir)) == [
        (0, [], None, 1, 7, 0, 1, 0)
    ]


def test_rerun_overwrites_star_schema(spark, small_dir, odd_dir, out):
    PLANS["star_schema_etl"](spark, small_dir, out.path)
    rerun_df = PLANS["star_schema_etl"](spark, odd_dir, out.path)
    assert_tables_equal(rerun_df, run_duckdb_query("star_schema_etl", odd_dir))
    geography_schema = dict.fromkeys(
        ["region", "province", "district", "geo_code"], "string"
    )
    assert_tables_equal(
        out.read_csv("dim_geography", geography_schema),
        run_duckdb_query("dim_geography", odd_dir),
    )
    slice_df = star_schema.query_star_schema(
        out, ["region", "province", "year", "severity"], [2023, 2024]
    )
    assert_tables_equal(slice_df, run_duckdb_query("star_slice", odd_dir))


def test_changed_notifications_are_reloaded_with_reader_options(
    run, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(weekly_forecast, "publish_weekly_forecast", lambda *_: None)
    options = ["--format", "csv", "--separator", "|", "--encoding", "ISO-8859-1"]
    for count in (1, 2):
        text = "\n".join([HEADER, *[RECORD.replace("NORTE", "PEÑA")] * count])
        (tmp_path / "cases.dat").write_text(text.replace(";", "|"), "ISO-8859-1")
        assert run("etl-and-forecast", "--input", tmp_path / "cases.dat", *options) == 0
        assert rows_of(out.read_fact().select("region")) == [("PEÑA",)] * count


def test_accident_audit_reconciles_row_counts(spark, odd_dir, out):
    cleaned = PLANS["accident_clean"](spark, odd_dir, out.path).toPandas()
    audit = out.read_json("accident_audit")
    raw = pd.read_parquet(f"{odd_dir}/road_accidents.parquet")
    assert (audit["rows_read"], audit["rows_kept"]) == (len(raw), len(cleaned))
    assert audit["repeated_rows"] == raw.duplicated().sum()
    assert audit["unreadable_deaths"] == cleaned.deaths.isna().sum()
