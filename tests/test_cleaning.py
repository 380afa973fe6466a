"""Tests for cleaning raw notifications into fact rows."""

import pytest

from epitide.operators.cleaning import build_fact, rejected_rows
from epitide.schemas import FACT_SCHEMA, MissingColumnsError
from epitide.study import Study
from tests.support import create_fact_df, create_input_df, make_notification, rows_of


def test_normalizes_raw_notification_into_typed_fact_row(spark):
    raw_row = make_notification(
        region=" sur ",
        geo_code="010101 ",
        disease="grave",
        week="07.0",
        age=18,
        age_unit=" m",
    )
    fact_df = create_fact_df(spark, [raw_row])
    assert dict(fact_df.dtypes) == FACT_SCHEMA
    assert fact_df.first().asDict() == {
        "period_key": "2024-W07",
        "year": 2024,
        "week": 7,
        "region": "SUR",
        "province": "ALTA",
        "district": "UNO",
        "geo_code": "010101 ",
        "health_office": "OFICINA NORTE",
        "severity": "Grave",
        "diagnosis_code": "A97.0",
        "is_severe": 1,
        "sex": "Femenino",
        "age_years": 1.5,
        "age_band": "0-4",
        "cases": 1,
    }


def test_identical_notifications_are_not_deduplicated(spark):
    assert create_fact_df(spark, [make_notification()] * 3).count() == 3


def test_each_notification_is_accepted_or_rejected_with_raw_values(spark):
    periods = [
        (2000, 1),
        (2024, 53),
        (1999, 1),
        (2025, "x"),
        (2024, 54),
        (2024, "x"),
        (None, 0),
    ]
    raw_df = create_input_df(
        spark, "notifications", [make_notification(year=y, week=w) for y, w in periods]
    )
    assert rows_of(build_fact(raw_df).select("year", "week")) == [(2000, 1), (2024, 53)]
    assert set(rows_of(rejected_rows(raw_df).select("year", "week", "reason"))) == {
        ("1999", "1", "year_out_of_range"),
        ("2025", "x", "year_out_of_range"),
        ("2024", "54", "week_out_of_range"),
        ("2024", "x", "week_unreadable"),
        (None, "0", "year_unreadable"),
    }


def test_study_defines_valid_year_range(spark):
    raw_df = create_input_df(
        spark, "notifications", [make_notification(year=year) for year in (1995, 2001)]
    )
    assert rows_of(build_fact(raw_df, Study(1990, 1999)).select("year")) == [(1995,)]


def test_missing_columns_fail_fast(spark):
    raw_df = create_input_df(spark, "notifications", [make_notification()]).drop(
        "week", "sex"
    )
    with pytest.raises(MissingColumnsError, match="week, sex"):
        build_fact(raw_df)
