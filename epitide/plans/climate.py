"""Plans for preparing climate data and analyzing its relationship to case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitide.jobs.climate_load import publish_climate_panel
from epitide.operators import climate, climate_signal
from epitide.operators.leaders import region_weights
from epitide.plans.folders import cases, outputs, load_climate_panel, table
from epitide.study import DEFAULT_STUDY, Study


def climate_panel_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the climate readings and write one row per region and month."""
    readings = table(spark, data_dir, "climate_monthly")
    return publish_climate_panel(readings, outputs(spark, output_dir))


def climate_pivot(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pivot climate data for the most affected regions to wide format, one row per month."""
    weights = region_weights(cases(spark, data_dir, study), study.leading_regions)
    return climate.pivot_climate_by_rank(
        load_climate_panel(spark, data_dir), weights, study.leading_regions
    )


def national_climate(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute a national climate series as the case-weighted mean of the most affected regions."""
    weights = region_weights(cases(spark, data_dir, study), study.leading_regions)
    return climate.weighted_national_climate(
        load_climate_panel(spark, data_dir), weights
    )


def regional_climate_join(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join monthly case counts to the raw climate readings on region and month."""
    readings = table(spark, data_dir, "climate_monthly")
    return climate.join_cases_with_readings(cases(spark, data_dir, study), readings)


def climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly climate anomalies relative to each region's seasonal baseline."""
    return climate.compute_anomalies(load_climate_panel(spark, data_dir))


def climate_anomaly_signal(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Correlate each region's climate anomalies with its case anomalies 0-3 months later."""
    fact = cases(spark, data_dir, study)
    return climate_signal.regional_climate_correlations(
        fact, load_climate_panel(spark, data_dir), study
    )


def district_climate_lead(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find each district's best lead time, in months, from rain and humidity anomalies to cases."""
    fact = cases(spark, data_dir, study)
    return climate_signal.best_district_leads(
        fact, load_climate_panel(spark, data_dir), study
    )


def climate_early_warning(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count hits and false alarms per region for warnings triggered by wet, humid months."""
    fact = cases(spark, data_dir, study)
    return climate_signal.early_warning_skill(
        fact, load_climate_panel(spark, data_dir), study
    )


def climate_outbreak_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate outbreak cases attributable to warm, wet periods per region, with a 95% interval."""
    fact = cases(spark, data_dir, study)
    return climate_signal.outbreak_attribution(
        fact, load_climate_panel(spark, data_dir), study
    )
