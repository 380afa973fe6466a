"""Plans for decision support: alert zones, risk rankings, seasonality and 12-month projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitide.jobs.decision_report import publish_decision_report
from epitide.models import projection
from epitide.models.clustering import cluster_points
from epitide.operators import channel, risk, seasons
from epitide.operators.counts import (
    DISTRICT_KEYS,
    NATIONAL_KEYS,
    REGION_KEYS,
    materialize_aggregate,
)
from epitide.operators.series import monthly_series
from epitide.plans.folders import cases, outputs
from epitide.runtime import materialize
from epitide.schemas import PLACE_COLUMNS
from epitide.study import DEFAULT_STUDY, Study

NUM_SEASON_CLUSTERS = 3


def decision_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the endemic channel, ranking and projection; return metrics for recommendations."""
    out = outputs(spark, output_dir)
    out.write_fact(cases(spark, data_dir, study))
    return publish_decision_report(out, study)


def endemic_channel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify the current year's national weekly counts into zones derived from baseline years."""
    return channel.channel_zones(cases(spark, data_dir, study), NATIONAL_KEYS, study)


def regional_endemic_channel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each region's weeks against its own endemic channel and count epidemic weeks."""
    zones = channel.channel_zones(cases(spark, data_dir, study), REGION_KEYS, study)
    return channel.with_epidemic_weeks(zones, REGION_KEYS)


def district_endemic_channel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify each district's weeks against its own endemic channel and count epidemic weeks."""
    zones = channel.channel_zones(cases(spark, data_dir, study), DISTRICT_KEYS, study)
    return channel.with_epidemic_weeks(zones, DISTRICT_KEYS)


def epidemic_episodes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group consecutive epidemic weeks per district into episodes, with peak and excess cases."""
    zones = channel.channel_zones(cases(spark, data_dir, study), DISTRICT_KEYS, study)
    return channel.find_epidemic_episodes(zones, DISTRICT_KEYS)


def epidemic_weeks_history(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each district's weeks per zone in past years, using point-in-time thresholds."""
    return channel.zone_history(cases(spark, data_dir, study), DISTRICT_KEYS, study)


def region_risk_ranking(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank regions for resource allocation by current burden, total burden and severity."""
    return risk.rank_regions(cases(spark, data_dir, study), study)


def district_risk_ranking(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank districts by risk score, nationally and within each region."""
    fact = materialize_aggregate(
        cases(spark, data_dir, study), *PLACE_COLUMNS, "year", severity=True
    )
    return risk.rank_districts(fact, study)


def risk_ranking_history(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank regions as of each year end, with the year-over-year change in rank."""
    return risk.rank_regions_by_year(cases(spark, data_dir, study), study)


def district_peak_season(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find each district's seven-week peak season, so control measures can start ahead of it."""
    return seasons.find_peak_season(cases(spark, data_dir, study), DISTRICT_KEYS)


def district_season_clusters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster districts by seasonal profile, so each cluster can share a control schedule."""
    profiles = materialize(
        seasons.seasonal_profiles(cases(spark, data_dir, study), DISTRICT_KEYS)
    )
    clustered = cluster_points(profiles, "geo_code", "shape", NUM_SEASON_CLUSTERS)
    return clustered.drop("shape").withColumnRenamed("cluster", "season_cluster")


def national_projection(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Project national cases for the next 12 months, including the total and peak."""
    return projection.project_by_arima(
        cases(spark, data_dir, study), NATIONAL_KEYS, study
    )


def regional_projection(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Project each region's cases for the next 12 months, including the total and peak."""
    return projection.project_by_arima(
        cases(spark, data_dir, study), REGION_KEYS, study
    )


def district_recursive_projection(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Project each district's cases for the next 12 months using recursive autoregression."""
    series = monthly_series(cases(spark, data_dir, study), DISTRICT_KEYS, study)
    return projection.project_by_autoregression(series, DISTRICT_KEYS, study)
