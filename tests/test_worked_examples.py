"""Tests of complex plans on small synthetic datasets against hand-calculated expected values."""

import math

import pytest

from epitide.plans.catalog import PLANS
from tests.support import create_data_dir, make_notification, rows_of

SEVERE_DISEASE = "FIEBRE GRAVE"

# A week number that starts in each month, January through December.
WEEK_BY_MONTH = [2, 6, 10, 15, 19, 23, 28, 32, 37, 41, 46, 50]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_plan(name, condition="true", **tables):
        data_dir = create_data_dir(tmp_path_factory.mktemp(name), **tables)
        return rows_of(PLANS[name](spark, data_dir).filter(condition))

    return run_plan


def make_tied_cases():
    """Build cases tied at three each by year (2022 and 2024) and by region (NORTE and null)."""
    null_location = {
        "region": None,
        "province": None,
        "district": "DOS",
        "health_office": None,
    }
    return [
        make_notification(),
        make_notification(
            year=2022, week=9, district="UN�", disease=SEVERE_DISEASE, region=" norte "
        ),
        make_notification(year=2022, week=10, district="UN�", age=None, sex=None),
        make_notification(geo_code="20202", week=1, disease=None, **null_location),
        make_notification(geo_code="20202", week=1, year=2022, **null_location),
        make_notification(geo_code=None, region=None),
        make_notification(year=1999),
    ]


def test_kpis_break_ties_by_earliest_year_and_non_null_region(run):
    assert run("kpi_summary", notifications=make_tied_cases()) == [
        (6, 1, 16.67, "2000-2024", 2022, 3, "NORTE", 3, 2, 3, 50.0)
    ]
    assert run("district_kpis", notifications=make_tied_cases()) == [
        ("010101", 3, 1, 33.33, "2022-W09", "2024-W07", 2022, 2, 1, 33.33),
        ("20202", 2, 0, 0.0, "2022-W01", "2024-W01", 2022, 1, 1, 50.0),
    ]


def test_percentages_round_half_to_even(run):
    cases = [
        make_notification(disease=SEVERE_DISEASE),
        *[make_notification()] * 2,
        *[make_notification(year=2001)] * 29,
    ]
    ((_, _, severe_pct, *_, recent_pct),) = run("kpi_summary", notifications=cases)
    assert (severe_pct, recent_pct) == (3.12, 9.38)


def test_valid_spelling_is_preferred_over_more_frequent_corrupted_one(run):
    tied_spellings = [
        make_notification(geo_code="3", district=name) for name in ("B", "A", "", None)
    ]
    assert run(
        "geography_conformed", notifications=make_tied_cases() + tied_spellings
    ) == [
        ("010101", "NORTE", "ALTA", "UNO", 2, 3),
        ("20202", None, None, "DOS", 1, 2),
        ("3", "NORTE", "ALTA", "A", 4, 4),
    ]


def test_cube_distinguishes_null_region_from_subtotal(run):
    condition = "grouped_by IN ('total', 'region', 'year,region')"
    rows = run("dashboard_cube", condition, notifications=make_tied_cases())
    assert [row[:3] + row[6:] for row in rows] == [
        ("region", None, "NORTE", 3, 1, 1),
        ("region", None, None, 3, 0, 1),
        ("total", None, None, 6, 1, 2),
        ("year,region", 2022, "NORTE", 2, 1, 1),
        ("year,region", 2022, None, 1, 0, 1),
        ("year,region", 2024, "NORTE", 1, 0, 1),
        ("year,region", 2024, None, 2, 0, 1),
    ]


def test_drilldown_computes_shares_for_null_locations(run):
    rows = run("geography_drilldown", "year = 2024", notifications=make_tied_cases())
    assert [(level, *rest[:4], rest[5]) for level, _, *rest in rows] == [
        ("district", "NORTE", "ALTA", "010101", 1, 1.0),
        ("district", None, "ALTA", None, 1, 1.0),
        ("district", None, None, "20202", 1, 1.0),
        ("nation", None, None, None, 3, None),
        ("province", "NORTE", "ALTA", None, 1, 1.0),
        ("province", None, "ALTA", None, 1, 0.5),
        ("province", None, None, None, 1, 0.5),
        ("region", "NORTE", None, None, 1, 1 / 3),
        ("region", None, None, None, 2, 2 / 3),
    ]


def test_office_quality_profile_counts_each_defect_independently(run):
    assert run("office_quality_profile", notifications=make_tied_cases()) == [
        ("OFICINA NORTE", 2022, 2, 1, 1, 0, 1, 0, 2),
        ("OFICINA NORTE", 2024, 2, 0, 0, 0, 0, 1, 1),
        (None, 2022, 1, 0, 0, 0, 0, 1, 1),
        (None, 2024, 1, 0, 0, 1, 0, 1, 1),
    ]


def test_each_year_is_classified_against_its_own_baseline(run):
    # The baseline quartiles are 2, 5 and 8. Counts in 2024 equal each one, then exceed them all.
    baseline = {2015: 1, 2016: 2, 2018: 3, 2019: 5, 2020: 7, 2021: 8, 2022: 9}
    counts = {
        (year, week): cases for year, cases in baseline.items() for week in (1, 2, 3, 4)
    }
    counts |= {(2024, 1): 2, (2024, 2): 5, (2024, 3): 8, (2024, 4): 9, (2024, 53): 9}
    counts |= {(2017, 4): 30, (2023, 4): 30}
    cases = [
        make_notification(year=y, week=w)
        for (y, w), n in counts.items()
        for _ in range(n)
    ]
    rows = run(
        "epidemic_weeks_history",
        "year IN (2014, 2015, 2023, 2024)",
        notifications=cases,
    )
    assert [row[1:] for row in rows] == [
        (2014, 0, 0, 0, 52, None),
        (2015, 4, 0, 0, 48, 1),
        (2023, 1, 0, 0, 51, 4),
        (2024, 1, 1, 1, 49, 4),
    ]


def make_ranking_cases(regions):
    """Build cases whose 2024 scores are B = 50 + 30, C = D = 50 ln 2 / ln 3 + 20, and A = 30."""
    years_by_district = {
        "A": [2023] * 3,
        "B": [2023, 2024, 2024],
        "C": [2024],
        "D": [2024],
    }
    return [
        make_notification(
            geo_code=geo_code,
            region=region,
            year=year,
            disease=SEVERE_DISEASE * (geo_code in "CD"),
        )
        for geo_code, region in zip(years_by_district, regions, strict=True)
        for year in years_by_district[geo_code]
    ]


def test_ranking_history_uses_only_cases_up_to_each_year(run):
    assert run("risk_ranking_history", notifications=make_ranking_cases("ABCD")) == [
        (2023, "A", 3, 3, 0.0, 2.0, 80.0, "Crítico", 1, None),
        (2023, "B", 1, 1, 0.0, 2.0, 0.0, "Bajo", 2, None),
        (2024, "A", 0, 3, 0.0, 0.0, 30.0, "Medio", 4, -3),
        (2024, "B", 2, 3, 0.0, 2.0, 80.0, "Crítico", 1, 1),
        (2024, "C", 1, 1, 100.0, 2.0, 51.5, "Alto", 2, None),
        (2024, "D", 1, 1, 100.0, 2.0, 51.5, "Alto", 3, None),
    ]


def test_districts_are_ranked_nationally_and_within_null_region(run):
    assert run(
        "district_risk_ranking", notifications=make_ranking_cases([None, "SUR"] * 2)
    ) == [
        ("A", None, 0, 3, 0.0, 0.0, 30.0, "Medio", 4, 2),
        ("B", "SUR", 2, 3, 0.0, 2.0, 80.0, "Crítico", 1, 1),
        ("C", None, 1, 1, 100.0, 2.0, 51.5, "Alto", 2, 1),
        ("D", "SUR", 1, 1, 100.0, 2.0, 51.5, "Alto", 3, 2),
    ]


def make_three_year_march_data():
    """Build 0, 1 and 3 cases per region for March 2020-2022, plus prior-month climate readings."""
    rain_and_humidity = {
        ("NORTE", 1): [(1, 1), (2, 3), (3, 2)],
        ("NORTE", 2): [(3, 1), (2, 3), (1, 2)],
        ("SUR", 2): [(3, 3), (1, 1), (3, 3)],
    }
    readings = [
        {"region": region, "year_month": 100 * year + month}
        | {"temperature": 20, "precipitation": rain, "humidity": humidity}
        for (region, month), values in rain_and_humidity.items()
        for year, (rain, humidity) in enumerate(values, start=2020)
    ]
    cases = [
        make_notification(region=region, geo_code=region, year=year, week=10)
        for region in ("NORTE", "SUR", "NO CLIMATE")
        for year in (2021, 2022, 2022, 2022)
    ]
    return {"notifications": cases, "climate_monthly": readings}


# In units of ln 2, the case anomalies of the six pairs are 0, 0, 0, -0.12, 0.88 and 1.88. The sum
# of squared deviations is 3.1616 for cases and 4 for climate; the cross products sum to 2 or 1.
STRONG, WEAK = (round(cross_sum / math.sqrt(4 * 3.1616), 9) for cross_sum in (2, 1))


def test_correlation_is_null_for_constant_series(run):
    rows = run(
        "climate_anomaly_signal", "region != 'SUR'", **make_three_year_march_data()
    )
    corr_by_lead = {
        "humidity": [None, WEAK, WEAK, None],
        "precipitation": [None, -STRONG, STRONG, None],
        "temperature": [None] * 4,
    }
    assert rows == [
        ("NORTE", m, lead, 6, r)
        for m in corr_by_lead
        for lead, r in enumerate(corr_by_lead[m])
    ]


def test_best_lead_is_chosen_by_highest_signed_correlation_then_shortest_lead(run):
    assert run(
        "district_climate_lead", "region != 'SUR'", **make_three_year_march_data()
    ) == [
        ("NORTE", "humidity", "NORTE", 1, 6, WEAK),
        ("NORTE", "precipitation", "NORTE", 2, 6, STRONG),
    ]


def test_early_warning_requires_both_anomalies_to_be_positive(run):
    assert run("climate_early_warning", **make_three_year_march_data()) == [
        ("NORTE", 0, 0, 2, 4, 0.0, None),
        ("SUR", 1, 1, 1, 0, 0.5, 0.5),
    ]


def make_district_cases(geo_code, year_months):
    year_weeks = (
        (year_month // 100, WEEK_BY_MONTH[year_month % 100 - 1])
        for year_month in year_months
    )
    return [
        make_notification(geo_code=geo_code, year=year, week=week)
        for year, week in year_weeks
    ]


def test_backtest_fold_requires_24_months_of_history_at_origin(run):
    recent_months = [*[202312] * 4, *[202411] * 2, *[202412] * 3]
    cases = make_district_cases(
        "a", [202212, 202312, *recent_months]
    ) + make_district_cases("b", [202212, *recent_months])
    cases += make_district_cases("too young", [202301, *recent_months])
    assert run("baseline_backtest_by_horizon", notifications=cases) == [
        ("a", 1, 1, 1.0, 2.0, "persistence"),
        ("b", 1, 1, 1.0, 1.0, "tie"),
    ]


def test_eligibility_counts_observed_months_after_warm_up(run):
    months = [
        100 * year + month for year in range(2021, 2025) for month in range(1, 13)
    ]
    cases = make_district_cases("just", months[:42] * 2) + make_district_cases(
        "late", months[30:]
    )
    cases += make_district_cases(
        "gap", months[:20] + months[21:42]
    ) + make_district_cases(None, months)
    assert run("eligible_districts", notifications=cases) == [
        ("gap", 41, 23, 6, False),
        ("just", 42, 24, 6, True),
        ("late", 18, 0, 6, False),
    ]


def test_accident_report_excludes_unknown_counts_and_other_years(run):
    columns = ("accident_id", "occurred_on", "state_name", "deaths", "injured")
    rows = [
        *[(1, "2022-07-04", " ohio ", "1", "2")] * 2,
        (1, "7/5/2022", "OHIO", "2.0", "4"),
        (2, "12/31/2022", "", "-1", "3"),
        (3, "2022-02-30", "OHIO", "9", "9"),
        (4, "2023-01-01", "OHIO", "9", "9"),
    ]
    accidents = [dict(zip(columns, row, strict=True)) for row in rows]
    assert run("accident_report", road_accidents=accidents) == [
        ("month", 12, None, 1, 0, None),
        ("month", 7, None, 2, 3, 4.5),
        ("state", None, "OHIO", 2, 3, 4.5),
        ("state", None, None, 1, 0, None),
        ("total", None, None, 3, 3, 4.5),
    ]
