"""Test forecasts for holdout accuracy, consistency across plans, determinism and data leakage."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from epitide.jobs.weekly_forecast import build_national_features
from epitide.models import arima, districts, ensembles, monthly, projection
from epitide.models.ensembles import Ensemble
from epitide.models.forest import RandomForestConfig, forecast_test_rows
from epitide.models.weekly import WEEKLY_FOREST
from epitide.operators.counts import DISTRICT_KEYS, NATIONAL_KEYS
from epitide.operators.features import (
    BASE_INPUTS,
    EXOGENOUS_INPUTS,
    monthly_inputs,
    with_month_split,
)
from epitide.plans import folders
from epitide.study import DEFAULT_STUDY, Study
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    create_fact_df,
    make_notification,
    rows_of,
    run_plans,
)

# Expected row count of each plan when the input has no cases.
EMPTY_INPUT_ROW_COUNTS = {
    "monthly_model_comparison": 8,
    "weekly_forecast_job": 0,
    "weekly_forecast_update": 0,
    "weekly_random_holdout": 0,
    "feature_importances": 0,
    "walk_forward_backtest": 0,
    "monthly_forest_forecast": 0,
    "monthly_boosted_forecast": 0,
    "monthly_lagged_climate_forecast": 0,
    "monthly_prediction_table": 0,
    "regional_forest_forecast": 0,
    "regional_seasonal_arimax": 0,
    "district_pooled_forecast": 0,
    "district_weekly_forecast": 0,
    "district_seasonal_arima": 0,
    "district_model_comparison": 0,
    "district_recursive_projection": 0,
    "regional_projection": 0,
    "national_projection": 12,
}


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    futures = run_plans(spark, EMPTY_INPUT_ROW_COUNTS, sample_dir)
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def exact(sample_dir):
    return lambda name: run_duckdb_query(name, sample_dir).to_pandas()


def compute_rmse_ratio(forecasts, log_baseline):
    """Return the ratio of forecast RMSE to baseline RMSE, both on the log1p scale."""
    actual = np.log1p(forecasts.actual)
    mses = (
        ((actual - predicted) ** 2).mean()
        for predicted in (np.log1p(forecasts.predicted), log_baseline)
    )
    return np.sqrt(np.divide(*mses))


def scores(actual, predicted):
    error = np.asarray(actual) - np.asarray(predicted)
    mse = (error**2).mean()
    return [np.sqrt(mse), np.abs(error).mean(), 1 - mse / np.var(actual)]


def get_reported_scores(forecasts):
    metrics = scores(forecasts.actual, forecasts.predicted)
    return [
        round(value, digits) for value, digits in zip(metrics, (1, 1, 3), strict=True)
    ]


def get_distinct_scores(rows):
    (metrics,) = rows[["rmse", "mae", "r2"]].drop_duplicates().to_numpy().tolist()
    return metrics


def compute_mean_log_cases(rows, key):
    return (
        np.log1p(rows.query("year_month < 202400").set_index(key).cases)
        .groupby(key)
        .mean()
    )


def test_refit_reproduces_weekly_predictions_and_scores(spark, sample_dir, result):
    features_df = build_national_features(
        folders.cases(spark, sample_dir, DEFAULT_STUDY).repartition(5)
    )
    refit_forecasts = (
        forecast_test_rows(WEEKLY_FOREST.fit(features_df), features_df)
        .sort("week")
        .toPandas()
    )
    published = result("weekly_forecast_job").sort_values("week")
    assert (
        published.predicted.tolist()
        == np.floor(refit_forecasts.predicted + 0.5).tolist()
    )
    assert get_distinct_scores(published) == get_reported_scores(refit_forecasts)


def reference_seasonal_arima(months, regressors, known):
    """Fit SARIMA on the first `known` months and forecast the rest.

    This reference implementation solves the least-squares fit with loops and finite differences.
    """
    log_cases = np.log1p(months.cases.to_numpy())
    seasonal_diffs = log_cases[12:] - log_cases[:-12]
    exog = months[list(regressors)].diff(12)[12:].to_numpy()

    def run_filter(coefficients):
        (ar, seasonal_ar, ma), exog_effect = coefficients[:3], exog @ coefficients[3:]
        errors, innovations = [0.0] * 13, [0.0]
        for step, error in enumerate(seasonal_diffs - exog_effect):
            seasonal_term = errors[-12] - ar * errors[-13]
            expected = (
                ar * errors[-1] + seasonal_ar * seasonal_term + ma * innovations[-1]
            )
            errors.append(error if step < known - 12 else expected)
            innovations.append(errors[-1] - expected)
        return np.array(innovations), log_cases[:-12] + exog_effect + errors[13:]

    params = np.append(0.5, np.zeros(2 + len(regressors)))
    for _ in range(60):
        innovations = run_filter(params)[0]
        derivatives = [
            (run_filter(params + step)[0] - innovations) / 1e-6
            for step in 1e-6 * np.eye(len(params))
        ]
        params -= np.linalg.lstsq(np.transpose(derivatives), innovations)[0] / 2
    return np.expm1(run_filter(params)[1][known - 12 :])


@pytest.mark.parametrize(
    ("model", "regressors"), [("sarima", ()), ("sarimax", EXOGENOUS_INPUTS)]
)
def test_arima_scores_match_reference_implementation(result, exact, model, regressors):
    months = exact("monthly_features").sort_values("year_month")
    train_size = (months.year < 2024).sum()
    expected = scores(
        months.cases[train_size:],
        reference_seasonal_arima(months, regressors, train_size),
    )
    actual = get_distinct_scores(
        result("monthly_model_comparison").query("model == @model")
    )
    assert actual == pytest.approx(expected, rel=0.01, abs=0.01)


def test_monthly_tree_models_beat_mean_baseline_and_agree_across_plans(result, exact):
    months = exact("monthly_features").sort_values("year_month")
    train = months.query("year < 2024")
    test = months.query("year == 2024")
    comparison = result("monthly_model_comparison")
    prediction_table = result("monthly_prediction_table")
    assert comparison.error.isna().all() and comparison.rmse.notna().all()
    assert set(zip(comparison.train_rows, comparison.test_rows)) == {
        (len(train), len(test))
    }

    tree_forecasts = pd.concat(
        [result("monthly_forest_forecast"), result("monthly_boosted_forecast")]
    )
    forecasts = dict(list(tree_forecasts.sort_values("year_month").groupby("model")))
    for rows in forecasts.values():
        assert rows.actual.tolist() == test.cases.tolist()
        assert compute_rmse_ratio(rows, np.log1p(train.cases).mean()) < 0.6
    for model, lag_col in {"persistence": "lag1", "seasonal_naive": "lag12"}.items():
        forecasts[model] = test.assign(actual=test.cases, predicted=test[lag_col])
    for model, rows in forecasts.items():
        assert get_distinct_scores(
            comparison[comparison.model == model]
        ) == get_reported_scores(rows)
    for model in ("forest", "boosted_climate", "persistence"):
        table_predictions = prediction_table.sort_values("month")[model]
        assert table_predictions.tolist() == forecasts[model].predicted.round().tolist()


def test_lagged_climate_models_beat_mean_baseline(result, exact):
    mean_log_cases = np.log1p(
        exact("monthly_features").query("year < 2024").cases
    ).mean()
    forecasts = result("monthly_lagged_climate_forecast")
    models = ["boosted", "boosted_lagged_climate", "forest", "forest_lagged_climate"]
    assert forecasts.groupby("model").size().to_dict() == dict.fromkeys(models, 12)
    for _, rows in forecasts.groupby("model"):
        assert get_distinct_scores(rows) == get_reported_scores(rows)
        assert compute_rmse_ratio(rows, mean_log_cases) < 0.6


def test_lag_features_dominate_importance_in_both_forests(result):
    importances = result("feature_importances")
    assert importances.groupby("model").size().to_dict() == {
        "forest_climate": 13,
        "weekly_forest": 7,
    }
    for _, rows in importances.groupby("model"):
        assert rows.importance.sum() == pytest.approx(1, abs=0.01)
        assert rows[rows.feature.str.startswith("lag")].importance.sum() > 0.5


def test_backtest_has_one_fold_per_month(result, exact):
    months = exact("monthly_features").sort_values("year_month", ignore_index=True)
    test_indices = months.query("year >= 2019").index
    expanding_mean = (
        np.log1p(months.cases).expanding().mean().shift()[test_indices].to_numpy()
    )
    folds = result("walk_forward_backtest").sort_values("year_month")
    assert set(folds.model) == {"forest", "forest_climate"}
    for _, rows in folds.groupby("model"):
        assert rows.train_rows.tolist() == test_indices.tolist()
        assert get_distinct_scores(rows) == get_reported_scores(rows)
        assert compute_rmse_ratio(rows, expanding_mean) < 0.7


def test_regional_models_beat_regional_mean_baseline(result, exact):
    forests = result("regional_forest_forecast")
    arimax = result("regional_seasonal_arimax")
    assert set(forests.region) == set(exact("top_region_weights").region)
    assert set(arimax.region) == set(exact("climate_anomaly_signal").region)
    assert arimax.error.isna().all()
    for _, rows in forests.groupby("region"):
        assert get_distinct_scores(rows) == get_reported_scores(rows)
    region_means = compute_mean_log_cases(exact("regional_features"), "region")
    assert compute_rmse_ratio(forests, forests.region.map(region_means)) < 0.85
    assert (
        compute_rmse_ratio(
            arimax,
            arimax.region.map(compute_mean_log_cases(exact("region_months"), "region")),
        )
        < 1
    )


def test_district_models_beat_baselines(result, exact):
    series = exact("district_monthly_series")
    pooled = result("district_pooled_forecast")
    sarima = result("district_seasonal_arima")
    train_sizes = series.query("year_month < 202400").groupby("geo_code").size()
    assert (
        sarima.set_index("geo_code").train_months.to_dict()
        == train_sizes[train_sizes >= 36].to_dict()
    )
    assert (
        sarima.horizon == sarima.year_month - 202400
    ).all() and sarima.error.isna().all()
    assert (
        compute_rmse_ratio(
            sarima, sarima.geo_code.map(compute_mean_log_cases(series, "geo_code"))
        )
        < 1
    )
    assert len(pooled) == len(
        exact("baseline_forecasts").query("model == 'seasonal_naive'")
    )
    assert compute_rmse_ratio(pooled, np.log1p(pooled.persistence)) < 1


def test_pooled_weekly_forest_beats_persistence_baseline(result, exact):
    forecasts = result("district_weekly_forecast")
    assert len(forecasts) == (exact("district_weekly_features").split == "test").sum()
    assert compute_rmse_ratio(forecasts, np.log1p(forecasts.persistence)) < 1


def test_district_comparison_ranks_forecasts_from_other_plans(result, exact):
    sarima = result("district_seasonal_arima").assign(model="sarima")
    pooled = result("district_pooled_forecast").assign(model="pooled_forest")
    forecasts = pd.concat(
        [exact("baseline_forecasts"), pooled, sarima.drop(columns="error")]
    )
    by_model = forecasts.groupby(["geo_code", "model"])
    ranked = result("district_model_comparison").sort_values(
        ["geo_code", "rmse", "model"]
    )
    assert ranked.model_rank.tolist() == [1, 2, 3, 4] * sarima.geo_code.nunique()
    for row in ranked.dropna().itertuples():
        rows = by_model.get_group((row.geo_code, row.model))
        assert [row.rmse, row.mae, row.r2] == pytest.approx(
            scores(rows.actual, rows.predicted), abs=1e-8
        )


def test_recursive_projection_matches_reference_implementation(result, exact):
    def build_features(log_cases, month):
        angle = 2 * np.pi * month / 12
        return [
            1,
            np.sin(angle),
            np.cos(angle),
            *(log_cases[-lag] for lag in (1, 2, 3, 12)),
        ]

    series = (
        exact("district_monthly_series").sort_values("year_month").groupby("geo_code")
    )
    histories = {
        geo_code: np.log1p(rows.cases).tolist()
        for geo_code, rows in series
        if len(rows) >= 12
    }
    samples = [
        (build_features(history[:n], n - len(history) + 1), history[n])
        for history in histories.values()
        for n in range(12, len(history))
    ]
    weights = np.linalg.lstsq(*map(np.array, zip(*samples, strict=True)))[0]
    projected = result("district_recursive_projection").sort_values("horizon")
    assert set(projected.geo_code) == set(histories)
    for geo_code, rows in projected.groupby("geo_code"):
        history = histories[geo_code]
        for month in range(1, 13):
            history.append(max(weights @ build_features(history, month), 0))
        assert rows.projected.tolist() == pytest.approx(
            np.expm1(history[-12:]), abs=1e-8
        )
        assert rows.projected_total.tolist() == pytest.approx(
            [rows.projected.sum()] * 12
        )


def test_national_projection_preserves_seasonality_and_level(result, exact):
    months = exact("monthly_cases").query("level == 'national'")
    recent_totals = months.groupby(months.year_month // 100).cases.sum().loc[2020:]
    seasonal_profile = months.groupby(months.year_month % 100).cases.sum()
    forecast = result("national_projection").sort_values("horizon", ignore_index=True)
    assert forecast.year_month.tolist() == list(range(202501, 202513))
    assert set(forecast.projected_total) == {forecast.projected.sum()}
    assert forecast.index[forecast.is_peak].tolist() == [forecast.projected.idxmax()]
    assert recent_totals.min() / 2 < forecast.projected.sum() < recent_totals.max() * 2
    assert np.corrcoef(forecast.projected, seasonal_profile)[0, 1] > 0.5


def test_plans_handle_empty_input(spark, empty_dir):
    futures = run_plans(spark, EMPTY_INPUT_ROW_COUNTS, empty_dir)
    assert {
        name: future.result().num_rows for name, future in futures.items()
    } == EMPTY_INPUT_ROW_COUNTS
    errors = futures["monthly_model_comparison"].result()["error"]
    assert set(errors.to_pylist()) == {"no test rows"}
    assert set(futures["national_projection"].result()["projected"].to_pylist()) == {0}


@pytest.fixture(scope="module")
def series(spark):
    """Return synthetic seasonal counts: six years for two districts and two years for a third."""
    rng = np.random.default_rng(0)
    rows = [
        (
            geo_code,
            year * 100 + month,
            int(rng.poisson(20 + 15 * np.sin(month * np.pi / 6))),
        )
        for geo_code, start_year in (("a", 2019), ("b", 2019), ("short", 2023))
        for year in range(start_year, 2025)
        for month in range(1, 13)
    ]
    return spark.createDataFrame(rows, "geo_code string, year_month int, cases long")


def inflate_cases(df, condition):
    return df.withColumn(
        "cases", F.expr(f"if({condition}, cases * 50, cases)")
    ).repartition(5)


def test_backtest_folds_have_no_leakage_from_later_months_or_other_series(series):
    def run_backtest(monthly_df):
        model = Ensemble("small", BASE_INPUTS, trees=60, depth=4)
        fits_df = ensembles.fit_walk_forward(
            monthly_inputs(monthly_df, DISTRICT_KEYS), DISTRICT_KEYS, [model], 2024
        )
        forecasts_df = ensembles.explode_predictions(fits_df, DISTRICT_KEYS).drop(
            "actual"
        )
        return rows_of(forecasts_df.filter("geo_code = 'a' AND year_month <= 202406"))

    expected = run_backtest(series)
    assert len(expected) == 6
    assert (
        run_backtest(inflate_cases(series, "year_month >= 202406 OR geo_code = 'b'"))
        == expected
    )


def test_pooled_forest_is_deterministic_and_has_no_test_year_leakage(series):
    def forecast_january(monthly_df):
        forest = RandomForestConfig("small", BASE_INPUTS, trees=5, depth=4)
        forecasts_df = districts.pooled_forecast(monthly_df, forest=forest)
        return forecasts_df.filter("year_month = 202401").select(
            "geo_code", "predicted"
        )

    assert_tables_equal(
        forecast_january(inflate_cases(series, "year_month > 202400")),
        forecast_january(series),
    )


def test_pooled_fit_uses_all_training_rows_and_configured_partition_count(
    series, monkeypatch
):
    def spy_fit(pipeline, df):
        fit_calls.append(
            (df.count(), df.select(F.spark_partition_id()).distinct().count())
        )
        return original_fit(pipeline, df)

    fit_calls, original_fit = [], Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", spy_fit)
    forest = replace(districts.POOLED_FOREST, partitions=3)
    districts.pooled_forecast(series.withColumn("cases", F.lit(0)), forest=forest)
    assert fit_calls == [(2 * 48, 3)] and forest.trees == 16


def test_fit_uses_more_partitions_than_cores_for_large_input(spark, monkeypatch):
    def spy_fit(pipeline, df):
        partition_sizes.extend(
            n for _, n in rows_of(df.groupBy(F.spark_partition_id()).count())
        )
        return original_fit(pipeline, df)

    partition_sizes = []
    original_fit = Pipeline.fit
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(Pipeline, "fit", spy_fit)
    monkeypatch.setattr("epitide.models.training.ROWS_PER_TASK", 500)
    train_df = spark.range(1_100 * cores).selectExpr(
        "id AS lag1", "id AS cases", "'train' AS split"
    )
    RandomForestConfig("forest", ("lag1",), trees=2, depth=2).fit(train_df)
    assert (len(partition_sizes), sum(partition_sizes)) == (3 * cores, 1_100 * cores)
    assert max(partition_sizes) <= 500


def test_forests_predict_within_training_range_with_one_training_row(series):
    constant_df = series.filter("geo_code = 'a' AND year_month >= 202212").withColumn(
        "cases", F.lit(5)
    )
    features_df = with_month_split(
        monthly_inputs(constant_df, DISTRICT_KEYS), DEFAULT_STUDY
    )
    per_series_df = ensembles.explode_predictions(
        ensembles.fit_holdout(features_df, DISTRICT_KEYS, [monthly.FOREST]),
        DISTRICT_KEYS,
    )
    for forecasts_df in (per_series_df, districts.pooled_forecast(constant_df)):
        assert rows_of(forecasts_df.select("predicted")) == [(5.0,)] * 12


def test_arima_records_failed_fit_and_continues(series):
    def forecast(monthly_df):
        split_df = with_month_split(monthly_df, DEFAULT_STUDY)
        return arima.forecast_seasonal_arima(split_df, DISTRICT_KEYS).drop("actual")

    outcomes_df = (
        forecast(series).groupBy("geo_code", "error").agg(F.count("predicted"))
    )
    assert rows_of(outcomes_df) == [
        ("a", None, 12),
        ("b", None, 12),
        ("short", arima.REASON_TOO_SHORT, 0),
    ]
    assert_tables_equal(
        forecast(inflate_cases(series, "year_month > 202400")), forecast(series)
    )


@pytest.mark.parametrize("reading", [600, 1e300])
def test_arima_reports_diverged_forecast(series, reading):
    extreme_regressor = F.expr(
        f"if(year_month > 202400 AND geo_code = 'a', {reading}, ln(1 + cases))"
    )
    split_df = with_month_split(series.filter("geo_code <> 'short'"), DEFAULT_STUDY)
    forecasts_df = arima.forecast_seasonal_arima(
        split_df.withColumn("x", extreme_regressor), DISTRICT_KEYS, ["x"]
    )
    outcomes_df = forecasts_df.groupBy("geo_code", "error").agg(F.count("predicted"))
    assert rows_of(outcomes_df) == [("a", arima.REASON_DIVERGED, 0), ("b", None, 12)]


def test_only_baselines_are_scored_without_training_rows(spark, sample_dir):
    monthly_df = spark.createDataFrame(
        run_duckdb_query("monthly_features", sample_dir)
    ).filter("year = 2024")
    monthly_df = with_month_split(monthly_df, DEFAULT_STUDY)
    fits_df = ensembles.fit_holdout(monthly_df, NATIONAL_KEYS, monthly.TREE_MODELS)
    rows = monthly.compare_models(
        monthly_df, ensembles.explode_predictions(fits_df, NATIONAL_KEYS)
    ).collect()
    assert {row.model for row in rows if row.error is None} == {
        "persistence",
        "seasonal_naive",
    }
    assert all((row.rmse is None) == (row.error is not None) for row in rows)


def test_arima_projection_falls_back_to_seasonal_naive_for_short_series(spark):
    fact_df = create_fact_df(
        spark, [make_notification(week=1)] * 2 + [make_notification(week=20)] * 5
    )
    projected_df = projection.project_by_arima(
        fact_df, NATIONAL_KEYS, Study(2024, 2024)
    ).filter("projected > 0")
    assert rows_of(projected_df) == [(202501, 1, 2, 7, False), (202505, 5, 5, 7, True)]
