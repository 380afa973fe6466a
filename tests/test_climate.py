"""Tests for the weighted national climate average and missing readings in model inputs."""

import pytest

from epitide.operators.climate import weighted_national_climate, build_climate_panel
from epitide.operators.features import lagged_climate_inputs, national_monthly_inputs
from tests.support import create_fact_df, create_input_df, make_notification, rows_of

MONTHS = [year * 100 + month for year in (2023, 2024) for month in range(1, 13)]


def create_climate_panel(spark, readings):
    rows = (
        {"region": region, "year_month": month, "temperature": temperature}
        | {"humidity": 70.0, "precipitation": 2.0}
        for region, month, temperature in readings
    )
    return build_climate_panel(create_input_df(spark, "climate_monthly", rows))


def make_weekly_cases(region, years):
    return [
        make_notification(region=region, year=y, week=w)
        for y in years
        for w in range(1, 53)
    ]


@pytest.mark.parametrize(("rescale", "february"), [(False, None), (True, 20.0)])
def test_missing_region_makes_month_null_unless_weights_are_rescaled(
    spark, rescale, february
):
    readings = [
        ("A", 202401, 18.0),
        ("A", 202401, 22.0),
        ("B", 202401, 28.0),
        ("C", 202401, 0.0),
    ]
    panel_df = create_climate_panel(
        spark, [*readings, ("A", 202402, 20.0), ("B", 202402, float("nan"))]
    )
    weights_df = spark.createDataFrame(
        [("A", 0.75), ("B", 0.25)], "region string, weight double"
    )
    national_df = weighted_national_climate(panel_df, weights_df, rescale).select(
        "year_month", "temperature"
    )
    assert rows_of(national_df) == [(202401, 22.0), (202402, february)]


def test_missing_reading_drops_its_month_and_the_next_two(spark):
    panel_df = create_climate_panel(
        spark, [("A", month, None if month == 202404 else 20.0) for month in MONTHS]
    )
    inputs_df = national_monthly_inputs(
        create_fact_df(spark, make_weekly_cases("A", [2023, 2024])), panel_df
    )
    assert sorted(row.month for row in inputs_df.collect()) == [
        1,
        2,
        3,
        7,
        8,
        9,
        10,
        11,
        12,
    ]


def test_lagged_inputs_exclude_test_year_from_weights(spark):
    fact_df = create_fact_df(
        spark, make_weekly_cases("A", [2023]) + make_weekly_cases("B", [2024])
    )
    panel_df = create_climate_panel(
        spark, [(r, m, t) for r, t in (("A", 10.0), ("B", 30.0)) for m in MONTHS]
    )
    for build_inputs, temperature in (
        (national_monthly_inputs, 20.0),
        (lagged_climate_inputs, 10.0),
    ):
        assert {
            row.temperature_lag1 for row in build_inputs(fact_df, panel_df).collect()
        } == {temperature}


def test_lagged_inputs_do_not_require_current_month_climate(spark):
    readings = [
        ("A", month, float(month)) for month in MONTHS if month not in (202404, 202412)
    ]
    fact_df = create_fact_df(spark, make_weekly_cases("A", [2023, 2024]))
    inputs_df = lagged_climate_inputs(fact_df, create_climate_panel(spark, readings))
    previous_month = dict(zip(MONTHS[12:], MONTHS[11:], strict=False))
    actual = dict(inputs_df["year_month", "temperature_lag1"].collect())
    assert actual == previous_month | {202405: 202304}
