"""Plans for building the time series and feature tables used in forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitide.jobs.monthly_study import publish_features
from epitide.operators import features, series
from epitide.operators.counts import DISTRICT_KEYS, NATIONAL_KEYS, weekly_counts
from epitide.plans.folders import (
    cases,
    outputs,
    load_climate_panel,
    load_regional_weekly_counts,
)
from epitide.study import DEFAULT_STUDY, Study


def weekly_features(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build national weekly features: seasonal terms, lags, log target and train/test split."""
    return features.weekly_inputs(
        weekly_counts(cases(spark, data_dir, study)), NATIONAL_KEYS, study
    )


def district_weekly_features(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build weekly features for each district, with missing weeks zero-filled."""
    fact = cases(spark, data_dir, study)
    return features.weekly_inputs(
        series.weekly_series(fact, DISTRICT_KEYS), DISTRICT_KEYS, study
    )


def monthly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish national monthly features: cases, case-weighted climate and lags of both."""
    fact = load_regional_weekly_counts(spark, data_dir, study)
    features_df = features.national_monthly_inputs(
        fact, load_climate_panel(spark, data_dir), study
    )
    return publish_features(features_df, outputs(spark, output_dir))


def regional_features(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build monthly features for each region from its own case and climate data."""
    fact = cases(spark, data_dir, study)
    return features.regional_monthly_inputs(
        fact, load_climate_panel(spark, data_dir), study
    )


def district_monthly_series(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return zero-filled monthly case counts for each district, starting at its first case."""
    return series.monthly_series(cases(spark, data_dir, study), DISTRICT_KEYS, study)


def eligible_districts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag districts that have enough months with cases to train and test their own model."""
    return features.compute_eligibility(
        cases(spark, data_dir, study), DISTRICT_KEYS, study
    )
