"""Tests for alert zones, risk scores and peak seasons against known expected values."""

import pytest

from epitide.operators import channel, risk, seasons
from epitide.operators.counts import REGION_KEYS
from epitide.operators.scoring import score_forecasts
from epitide.study import DEFAULT_STUDY
from tests.support import rows_of

# Each row: week, cases in the seven baseline years, current cases, expected quartiles and zone.
EXPECTED_CHANNEL_WEEKS = [
    (1, [272, 307, 183, 175, 570, 1534, 1051], 1623, (228, 307, 810), "epidemia"),
    (30, [381, 168, 29, 119, 217, 419, 404], 391, (144, 217, 392), "alerta"),
    (46, [135, 210, 89, 1069, 1616, 1120, 1240], 969, (172, 1069, 1180), "seguridad"),
    (50, [1, 2, 3, 5, 7, 8, 9], 8, (2, 5, 8), "alerta"),
    (51, [1, 2, 3, 5, 7, 8, 9], 2, (2, 5, 8), "exito"),
]

# Each row: total, severe, previous-year and current-year cases; expected severe %, trend, score and level.
EXPECTED_RISK_REGIONS = [
    (237961, 963, 79304, 32246, 0.4, 0.4, 85.5, "Crítico"),
    (122854, 288, 30735, 87864, 0.2, 2.9, 84.0, "Crítico"),
    (107074, 554, 6582, 7996, 0.5, 1.2, 80.3, "Crítico"),
    (32920, 268, 1853, 505, 0.8, 0.3, 72.3, "Alto"),
    (647, 0, 267, 201, 0.0, 0.8, 38.2, "Medio"),
    (28, 0, 0, 21, 0.0, 2.0, 20.4, "Bajo"),
    (1, 0, 0, 0, 0.0, 0.0, 0.0, "Bajo"),
]


@pytest.fixture
def counts(spark):
    schema = "region string, year int, week int, cases long, is_severe long"
    return lambda rows: spark.createDataFrame(rows, schema)


def test_channel_quartiles_and_zones(counts):
    years = [*DEFAULT_STUDY.baseline_years(), 2024, 2017]
    fact_df = counts(
        ("A", year, week, cases, 0)
        for week, baseline_cases, current_cases, _, _ in EXPECTED_CHANNEL_WEEKS
        for year, cases in zip(
            years, [*baseline_cases, current_cases, 10**6], strict=True
        )
    )
    zones_by_week = {row.week: row for row in channel.channel_zones(fact_df).collect()}
    assert sorted(zones_by_week) == list(range(1, 53))
    for week, _, current_cases, quartiles, zone in EXPECTED_CHANNEL_WEEKS:
        assert tuple(zones_by_week[week]) == (week, *quartiles, current_cases, 0, zone)


def test_episodes_are_consecutive_weeks_without_year_wraparound(counts):
    cases_by_week = {1: 2, 2: 5, 3: 5, 5: 1, 52: 3, 53: 9}
    zones_df = channel.channel_zones(
        counts(("A", 2024, w, n, 0) for w, n in cases_by_week.items()), REGION_KEYS
    )
    assert set(rows_of(channel.find_epidemic_episodes(zones_df, REGION_KEYS))) == {
        ("A", 1, 3, 3, 12, 12, 2),
        ("A", 5, 5, 1, 1, 1, 5),
        ("A", 52, 52, 1, 3, 3, 52),
    }


def test_risk_scores_levels_and_ranks(counts):
    fact_df = counts(
        row
        for n, (
            total_cases,
            severe_cases,
            previous_cases,
            current_cases,
            *_,
        ) in enumerate(EXPECTED_RISK_REGIONS)
        for row in (
            (
                f"R{n}",
                2010,
                1,
                total_cases - previous_cases - current_cases,
                severe_cases,
            ),
            (f"R{n}", 2023, 1, previous_cases, 0),
            (f"R{n}", 2024, 1, current_cases, 0),
        )
    )
    assert rows_of(risk.rank_regions(fact_df)) == [
        (f"R{n}", current_cases, total_cases, *expected_metrics, n + 1)
        for n, (total_cases, _, _, current_cases, *expected_metrics) in enumerate(
            EXPECTED_RISK_REGIONS
        )
    ]


def test_tied_regions_score_zero_and_rank_by_name(counts):
    ranking_df = risk.rank_regions(counts([("B", 2024, 1, 4, 1), ("A", 2024, 1, 4, 1)]))
    assert rows_of(ranking_df.select("region", "score", "risk_rank")) == [
        ("A", 0, 1),
        ("B", 0, 2),
    ]


def test_peak_season_ties_resolve_to_earliest_window(counts):
    fact_df = counts(
        [("A", 2020, 20, 3, 0), ("A", 2021, 53, 9, 0), ("B", 2020, 52, 1, 0)]
    )
    actual = seasons.find_peak_season(fact_df, REGION_KEYS)
    assert rows_of(actual) == [("A", 14, 20, 3, 1.0, 20), ("B", 46, 52, 1, 1.0, 52)]


def test_persistence_forecast_metrics(spark):
    cases = [
        4803,
        12138,
        37142,
        69337,
        96233,
        32247,
        7495,
        2939,
        1699,
        2164,
        2178,
        3901,
        4058,
    ]
    rows = [*zip(cases[1:], cases[:-1], strict=True), (10**6, None)]
    forecasts_df = spark.createDataFrame(rows, "actual long, predicted long")
    assert rows_of(score_forecasts(forecasts_df, [], rounded=True)) == [
        (12, 24446.0, 15693.6, 0.323)
    ]


def test_r2_is_null_for_constant_actuals_across_partitions(spark):
    partition_dfs = [spark.range(size, numPartitions=1) for size in (7, 5)]
    forecasts_df = (
        partition_dfs[0]
        .union(partition_dfs[1])
        .selectExpr("29L AS actual", "30L AS predicted")
    )
    assert rows_of(score_forecasts(forecasts_df, [])) == [(12, 1.0, 1.0, None)]
