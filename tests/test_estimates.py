"""Test sketches, clustering, risk scores and attribution on exact and simulated references."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from epitide.jobs.clinical import RISK_METRICS_OUTPUT
from epitide.models import clinical
from epitide.models.clustering import cluster_points
from epitide.operators.climate_signal import outbreak_attribution
from epitide.plans.catalog import PLANS
from epitide.schemas import CLIMATE_SCHEMA
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    create_input_df,
    rows_of,
    run_plans,
)

MEASURES = list(clinical.MEASURE_COLUMNS)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_valid_clusters(points, clusters, distances):
    """Assert that clusters are ordered by size, converged, and have correct centroid distances."""
    assert clusters.value_counts().sort_index().is_monotonic_decreasing
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances.to_numpy() == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters - 1]
    )
    assert (centroid_distances.argmin(axis=1) + 1 == clusters).mean() >= 0.99


def test_locality_sketches_approximate_exact_distinct_counts(spark, data_dir):
    cases = run_duckdb_query("locality_cases", data_dir).to_pandas().fillna("?")
    estimates = (
        PLANS["affected_localities_approx"](spark, data_dir).fillna("?").collect()
    )
    cases_by_region = dict(list(cases.groupby("region")))
    assert len(estimates) == cases.groupby(["region", "year"]).ngroups
    for row in estimates:
        codes = cases_by_region[row.region].set_index("year").locality_code
        year_codes = codes[codes.index == row.year]
        cumulative_codes = codes[codes.index <= row.year]
        assert row.cases == len(year_codes)
        assert row.localities == pytest.approx(year_codes.nunique(), rel=0.03, abs=1)
        assert row.localities_so_far == pytest.approx(
            cumulative_codes.nunique(), rel=0.03, abs=1
        )


def test_districts_are_clustered_by_seasonal_profile(spark, data_dir):
    series = run_duckdb_query("district_monthly_series", data_dir).to_pandas()
    monthly_cases = series.pivot_table(
        "cases", "geo_code", series.year_month % 100, "sum", fill_value=0
    )
    actual = PLANS["district_season_clusters"](spark, data_dir).toPandas()
    assert set(actual.geo_code) == set(
        monthly_cases.index[monthly_cases.sum(axis=1) >= 24]
    )
    counts = monthly_cases.loc[actual.geo_code].to_numpy()
    assert actual.peak_month.tolist() == (counts.argmax(axis=1) + 1).tolist()
    assert_valid_clusters(
        counts / counts.sum(axis=1, keepdims=True),
        actual.season_cluster,
        actual.distance,
    )


def test_patient_profiles_use_latest_complete_visit(spark, data_dir, sample_dir, out):
    visits = pd.read_parquet(f"{data_dir}/clinic_visits.parquet")
    complete_visits = visits[np.isfinite(visits[MEASURES]).all(axis=1)]
    latest_visits = (
        complete_visits.sort_values(["seen_at", "visit_id"])
        .groupby("patient_id")
        .tail(1)
    )
    actual = PLANS["clinical_profiles"](spark, data_dir, out.path).toPandas()
    assert sorted(actual.visit_id) == sorted(latest_visits.visit_id)

    measures = latest_visits.set_index("visit_id").loc[actual.visit_id, MEASURES]
    non_constant = measures.loc[:, measures.nunique() > 1]
    points = ((non_constant - non_constant.mean()) / non_constant.std()).to_numpy()
    assert_valid_clusters(points, actual.profile, actual.distance)
    if data_dir == sample_dir:
        assert (actual.distance**2).sum() < (points**2).sum() / 2
    profile_means = pd.read_csv(out.location("profile_means.csv"))
    expected = measures.groupby(actual.profile.to_numpy()).mean().to_numpy()
    assert profile_means[MEASURES].to_numpy() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([5], [1]),
        ([9, 2, 2, 9], [1, 2, 2, 1]),
        ([0] * 200 + [1, 1, 900], [1] * 200 + [2, 2, 3]),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, values, clusters):
    rows = [(point_id, [float(value)] * 12) for point_id, value in enumerate(values)]
    points_df = spark.createDataFrame(rows, "id int, point array<double>")
    actual = cluster_points(points_df, "id", "point", 3).orderBy("id").collect()
    assert [(row.cluster, row.distance) for row in actual] == [
        (cluster_id, 0) for cluster_id in clusters
    ]


def test_risk_scores_discriminate_outcomes_and_match_streaming_scores(
    spark, sample_dir, out
):
    scored_df = PLANS["clinical_risk_model"](spark, sample_dir, out.path)
    labelled = scored_df.toPandas().dropna()
    positive_ranks = labelled.risk.rank()[labelled.adverse_outcome == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    )
    assert auc > 0.75
    assert labelled.risk.mean() == pytest.approx(
        labelled.adverse_outcome.mean(), abs=0.05
    )
    assert out.read_json(RISK_METRICS_OUTPUT)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )

    triaged_df = PLANS["stream_triage"](spark, sample_dir)
    assert_tables_equal(triaged_df.drop("priority"), scored_df.drop("adverse_outcome"))
    for _, _, risk, priority in rows_of(triaged_df):
        assert priority == (
            "high" if risk >= 0.5 else "medium" if risk >= 0.2 else "low"
        )


def test_test_year_visits_are_scored_and_excluded_from_training(spark, odd_dir):
    visits_df = spark.read.parquet(f"{odd_dir}/clinic_visits.parquet")
    train_df = visits_df.filter("year(seen_at) < 2024")
    scored_df = clinical.score_visits(clinical.fit_risk_model(visits_df), visits_df)
    assert (
        scored_df.filter("risk BETWEEN 0 AND 1").count()
        == visits_df.count() - train_df.count()
    )
    train_only_model = clinical.fit_risk_model(train_df.repartition(3))
    assert_tables_equal(clinical.score_visits(train_only_model, visits_df), scored_df)


@pytest.mark.parametrize(("outcome", "risk"), [(0, 0.0), (1, 1.0), (None, None)])
def test_risk_model_handles_single_class_or_missing_labels(spark, outcome, risk):
    rows = (
        {
            "visit_id": y,
            "patient_id": 1,
            "seen_at": datetime(y, 1, 1),
            "adverse_outcome": outcome,
        }
        for y in (2023, 2024)
    )
    visits_df = create_input_df(spark, "clinic_visits", rows)
    scored_df = clinical.score_visits(clinical.fit_risk_model(visits_df), visits_df)
    assert rows_of(scored_df.select("visit_id", "risk")) == [(2024, risk)]


def test_estimates_are_empty_for_empty_input(spark, empty_dir):
    plan_names = ["clinical_risk_model", "stream_triage", "clinical_profiles"]
    plan_names += ["district_season_clusters", "affected_localities_approx"]
    plan_names += ["climate_outbreak_attribution"]
    assert all(
        future.result().num_rows == 0
        for future in run_plans(spark, plan_names, empty_dir).values()
    )


@pytest.mark.parametrize("effect", [3, 1])
def test_attribution_recovers_simulated_effect_despite_seasonality_and_trend(
    spark, tmp_path, effect
):
    rng = np.random.default_rng(0)
    case_rows, climate_rows = [], []
    for region in map(str, range(200)):
        is_warm_wet = False
        for year in range(2000, 2025):
            for month in range(1, 13):
                mean_cases = (
                    100 * month * 1.05 ** (year - 2000) * (effect if is_warm_wet else 1)
                )
                week = datetime(year, month, 14).timetuple().tm_yday // 7 + 1
                case_rows.append((region, year, week, int(rng.poisson(mean_cases))))
                is_warm_wet = rng.random() < 0.1 + (year - 2000) / 50
                climate_rows.append(
                    (
                        region,
                        year * 100 + month,
                        20.0 + is_warm_wet,
                        70.0,
                        5.0 + is_warm_wet,
                    )
                )
    counts = pd.DataFrame(case_rows, columns=["region", "year", "week", "cases"])
    counts.astype({"week": "int32"}).to_parquet(tmp_path / "fact")
    pd.DataFrame(climate_rows, columns=list(CLIMATE_SCHEMA)).to_parquet(
        tmp_path / "panel"
    )
    fact_df, panel_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("fact", "panel")
    )

    actual = outbreak_attribution(fact_df, panel_df).toPandas()
    expected_attributable = actual.outbreak_cases_after_spell * (1 - 1 / effect)
    assert actual.rate_ratio.to_numpy() == pytest.approx(effect, rel=0.05)
    assert (
        expected_attributable.between(
            actual.attributable_low, actual.attributable_high
        ).mean()
        > 0.9
    )
