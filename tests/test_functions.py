"""Test column expressions on edge-case inputs."""

from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from epitide.functions import labels, numeric, parsing, periods
from epitide.study import Study


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, schema, cases):
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        df = spark.createDataFrame(rows, schema)
        actual = [
            row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_outputs


def test_tidy_strips_spaces_but_not_tabs(check):
    cases = {" cañón ": "CAÑÓN", "\tsur": "\tSUR", "  ": "", None: None}
    check(parsing.tidy, "text string", cases)


def test_parse_int_handles_loosely_formatted_and_invalid_input(check):
    valid = {
        "7": 7,
        " 7 ": 7,
        "07": 7,
        "+7": 7,
        "\t7\n": 7,
        "12.9": 12,
        "-1.5": -1,
        "7.": 7,
    }
    boundaries = {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None}
    invalid = [
        "",
        " ",
        "x",
        "7,5",
        "1e1",
        "1 2",
        "1.2.3",
        ".5",
        "-",
        "٧",
        "0x7",
        "7\x00",
        None,
    ]
    check(
        parsing.parse_int,
        "text string",
        {**valid, **boundaries, **dict.fromkeys(invalid)},
    )


def test_parse_date_accepts_only_iso_and_us_formats(check):
    valid = dict.fromkeys(["2022-07-04", " 7/4/2022 ", "07/04/2022"], date(2022, 7, 4))
    invalid = [
        "2022-02-30",
        "2/29/2022",
        "13/1/2022",
        "7/4/22",
        "2022-07-04 10:00",
        "2022",
        "",
        None,
    ]
    check(parsing.parse_date, "text string", {**valid, **dict.fromkeys(invalid)})


def test_age_in_years_treats_unknown_units_as_years(check):
    cases = {
        (18, "M"): 1.5,
        (730, "D"): 2.0,
        (40, "A"): 40.0,
        (40, None): 40.0,
        (None, "A"): None,
    }
    check(labels.age_in_years, "age int, unit string", cases)


def test_age_bands_exclude_upper_bound(check):
    ages = [-1.0, 4.99, 5.0, 12.0, 18.0, 30.0, 45.0, 60.0, None]
    bands = [
        "0-4",
        "0-4",
        "5-11",
        "12-17",
        "18-29",
        "30-44",
        "45-59",
        "60+",
        "Sin dato",
    ]
    check(labels.age_band, "age double", dict(zip(ages, bands, strict=True)))


def test_classify_severity_uses_first_matching_rule(check):
    cases = {
        "GRAVE SIN SIGNOS": "Sin signos de alarma",
        "GRAVE CON SIGNOS": "Con signos de alarma",
        "NO GRAVE": "Grave",
        "SIGNOS": "Otro",
        None: "Otro",
    }
    check(labels.classify_severity, "disease string", cases)


def test_week_to_month_uses_week_start_date(check):
    cases = {
        (year, week): year * 100 + (date(year, 1, 1) + timedelta(weeks=week - 1)).month
        for year in (1900, 2000, 2003, 2024)
        for week in range(1, 54)
    }
    check(periods.week_to_month, "year int, week int", cases)


def test_period_key_round_trips_through_ordinal(check):
    cases = {(2024, 7): "2024-W07", (2003, 53): "2003-W53", (2000, 1): "2000-W01"}
    check(periods.period_key, "year int, week int", cases)
    check(
        lambda y, w: periods.period_key_from_ordinal(periods.week_ordinal(y, w)),
        "y int, w int",
        cases,
    )


def test_rounded_ratio_rounds_exact_value_half_to_even(check):
    pairs = [(a, b) for a in range(40) for b in (8, 40, 200)]
    pairs += [(107, 40), (10**12 + 1, 2 * 10**14)]
    cases = {pair: float(round(Fraction(*pair), 2)) for pair in pairs}
    check(
        lambda a, b: numeric.rounded_ratio(a, b, 2),
        "a long, b long",
        {**cases, (1, 0): None},
    )


def test_trend_ratio_handles_zero_or_null_previous_year(check):
    cases = {(3, 2): 1.5, (5, 0): 2.0, (0, 0): 0.0, (5, None): None}
    check(numeric.trend_ratio, "now long, before long", cases)


def test_baseline_years_exclude_outbreak_years():
    assert Study().baseline_years() == [2015, 2016, 2018, 2019, 2020, 2021, 2022]
    assert Study().baseline_years(2007) == list(range(2000, 2007))


def test_study_rejects_first_year_after_last_year():
    with pytest.raises(ValueError, match="after last_year"):
        Study(first_year=2024, last_year=2000)
