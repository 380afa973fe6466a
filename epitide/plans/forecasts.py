"""Plans that forecast the current year and evaluate forecast accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitide.jobs import monthly_study, weekly_forecast
from epitide.jobs.climate_load import publish_climate_panel
from epitide.models import districts, ensembles, monthly, weekly
from epitide.models.arima import forecast_seasonal_arima
from epitide.operators import baselines, features
from epitide.operators.counts import (
    DISTRICT_KEYS,
    NATIONAL_KEYS,
    REGION_KEYS,
    monthly_counts,
)
from epitide.operators.scoring import score_forecasts, with_scores
from epitide.operators.series import fill_missing_months
from epitide.plans.features import district_monthly_series, district_weekly_features
from epitide.plans.folders import (
    cases,
    outputs,
    load_climate_panel,
    load_regional_weekly_counts,
    table,
)
from epitide.runtime import materialize, run_concurrently
from epitide.study import DEFAULT_STUDY, Study


def _national_monthly_features(
    fact: DataFrame, climate: DataFrame, study: Study
) -> DataFrame:
    return features.with_month_split(
        features.national_monthly_inputs(fact, climate, study), study
    )


def _holdout_predictions(
    months: DataFrame, models: Sequence[ensembles.Ensemble]
) -> DataFrame:
    fits = ensembles.fit_holdout(months, NATIONAL_KEYS, models)
    return ensembles.explode_predictions(fits, NATIONAL_KEYS).drop("train_rows")


def _persistence_forecast() -> Column:
    return F.col("lag1").alias("persistence")


def weekly_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train the weekly random forest on the fact table and publish predictions and metrics."""
    out = outputs(spark, output_dir)
    out.write_fact(cases(spark, data_dir, study))
    return weekly_forecast.publish_weekly_forecast(out, study)


def weekly_random_holdout(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate how well the weekly random forest interpolates, using a random 20% holdout."""
    weekly_features = weekly_forecast.build_national_features(
        cases(spark, data_dir, study), study
    )
    return with_scores(weekly.predict_random_holdout(weekly_features), NATIONAL_KEYS)


def monthly_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Evaluate eight national models, with and without climate, and publish all study outputs."""
    out = outputs(spark, output_dir)
    run_concurrently(
        spark,
        lambda: out.write_fact(cases(spark, data_dir, study)),
        lambda: publish_climate_panel(table(spark, data_dir, "climate_monthly"), out),
    )
    return monthly_study.publish_monthly_study(out, study)


def monthly_forest_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast national cases one month ahead using random forests, with and without climate."""
    monthly_features = _national_monthly_features(
        load_regional_weekly_counts(spark, data_dir, study),
        load_climate_panel(spark, data_dir),
        study,
    )
    return _holdout_predictions(
        monthly_features, [monthly.FOREST, monthly.FOREST_CLIMATE]
    )


def monthly_boosted_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast national cases one month ahead using boosted trees, with and without climate."""
    monthly_features = _national_monthly_features(
        load_regional_weekly_counts(spark, data_dir, study),
        load_climate_panel(spark, data_dir),
        study,
    )
    return _holdout_predictions(
        monthly_features, [monthly.BOOSTED, monthly.BOOSTED_CLIMATE]
    )


def monthly_lagged_climate_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate whether climate features still improve forecasts when limited to lagged values."""
    fact = load_regional_weekly_counts(spark, data_dir, study)
    climate = load_climate_panel(spark, data_dir)
    models = (monthly.FOREST, monthly.BOOSTED, *monthly.LAGGED_CLIMATE_MODELS)
    forecasts = _holdout_predictions(
        features.lagged_climate_inputs(fact, climate, study), models
    )
    return with_scores(forecasts, ["model"])


def monthly_prediction_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the year's monthly actuals alongside the three forecasts shown on the dashboard."""
    fact = load_regional_weekly_counts(spark, data_dir, study)
    monthly_features = materialize(
        _national_monthly_features(fact, load_climate_panel(spark, data_dir), study)
    )
    forecasts = _holdout_predictions(monthly_features, monthly.CHARTED_MODELS)
    return monthly_study.publish_predictions(
        monthly_features, forecasts, outputs(spark, output_dir)
    )


def feature_importances(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return feature importances for the weekly and the monthly climate random forests."""
    fact = load_regional_weekly_counts(spark, data_dir, study)
    forest = weekly.WEEKLY_FOREST

    def compute_weekly_importances() -> DataFrame:
        model = forest.fit(weekly_forecast.build_national_features(fact, study))
        importances = forest.importances(model, weekly.IMPORTANCE_DIGITS)
        rows = [
            (forest.name, feature, importance)
            for feature, importance in importances.items()
        ]
        return spark.createDataFrame(
            rows, "model string, feature string, importance double"
        )

    def compute_monthly_importances() -> DataFrame:
        monthly_features = _national_monthly_features(
            fact, load_climate_panel(spark, data_dir), study
        )
        fits = ensembles.fit_holdout(
            monthly_features, NATIONAL_KEYS, [monthly.FOREST_CLIMATE]
        )
        return materialize(
            ensembles.importances(fits, NATIONAL_KEYS, monthly.IMPORTANCE_DIGITS)
        )

    return DataFrame.unionByName(
        *run_concurrently(
            spark, compute_weekly_importances, compute_monthly_importances
        )
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Backtest the monthly random forests over six years, refitting before each month."""
    monthly_features = _national_monthly_features(
        load_regional_weekly_counts(spark, data_dir, study),
        load_climate_panel(spark, data_dir),
        study,
    )
    return monthly.backtest_forests(monthly_features, study)


def regional_forest_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit and evaluate a random forest with climate features for each most-affected region."""
    fact = load_regional_weekly_counts(spark, data_dir, study)
    return monthly.forecast_top_regions(
        fact, load_climate_panel(spark, data_dir), study
    )


def regional_seasonal_arimax(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast the full year per region using seasonal ARIMA with same-year climate regressors."""
    fact = cases(spark, data_dir, study)
    monthly_features = features.gap_free_regional_inputs(
        fact, load_climate_panel(spark, data_dir), study
    )
    forecasts = forecast_seasonal_arima(
        monthly_features, REGION_KEYS, features.EXOGENOUS_INPUTS
    )
    return forecasts.drop("train_months", "year_before")


def baseline_forecasts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast monthly cases per district with persistence and seasonal naive baselines."""
    series = district_monthly_series(spark, data_dir, study)
    return baselines.forecast_baselines(series, DISTRICT_KEYS, study)


def baseline_metrics(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate both baselines per district, as the benchmark that fitted models must beat."""
    metrics = score_forecasts(
        baseline_forecasts(spark, data_dir, study), [*DISTRICT_KEYS, "model"]
    )
    return metrics.withColumnRenamed("periods", "months")


def baseline_backtest_by_horizon(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Backtest by district and horizon to show when seasonal naive outperforms persistence."""
    series = district_monthly_series(spark, data_dir, study)
    return baselines.backtest_by_horizon(series, DISTRICT_KEYS, study)


def district_pooled_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast district cases one month ahead with one random forest trained on all districts."""
    forecasts = districts.pooled_forecast(
        district_monthly_series(spark, data_dir, study), study
    )
    return forecasts.select(
        *DISTRICT_KEYS, "year_month", "actual", _persistence_forecast(), "predicted"
    )


def district_weekly_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast district cases one week ahead with one random forest trained on all districts."""
    weekly_features = district_weekly_features(spark, data_dir, study)
    forecasts = districts.fit_and_forecast(
        weekly_features, districts.POOLED_WEEKLY_FOREST
    )
    return forecasts.select(
        *DISTRICT_KEYS, "year", "week", "actual", _persistence_forecast(), "predicted"
    )


def district_seasonal_arima(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast the full year with a separate seasonal ARIMA model per district."""
    series = district_monthly_series(spark, data_dir, study)
    return districts.arima_forecast(series, study).drop("year_before")


def district_model_comparison(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank both baselines, the pooled random forest and seasonal ARIMA in every district."""
    counts = monthly_counts(cases(spark, data_dir, study), DISTRICT_KEYS).drop(
        "severe_cases"
    )
    return districts.rank_models(
        fill_missing_months(materialize(counts), DISTRICT_KEYS, study), study
    )
