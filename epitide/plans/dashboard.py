"""Plans for the dashboard: totals, breakdowns, rankings and geographic spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitide.jobs.star_schema import publish_indicators
from epitide.operators import indicators, leaders, localities, series, summaries
from epitide.operators.counts import DISTRICT_KEYS
from epitide.operators.summaries import SUMMARIES
from epitide.plans.folders import cases, outputs, table
from epitide.study import DEFAULT_STUDY, Study


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the eleven headline KPIs as a single document."""
    return publish_indicators(
        cases(spark, data_dir, study), outputs(spark, output_dir), study
    )


def district_kpis(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each district's burden, severity, active period, peak year and recent case share."""
    return indicators.place_indicators(
        cases(spark, data_dir, study), DISTRICT_KEYS, study
    )


def cases_by_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cases and severe cases per year, for the long-term trend."""
    return SUMMARIES["year"].of(cases(spark, data_dir, study))


def cases_by_week(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cases per year and week, for the epidemic curve."""
    return SUMMARIES["year_week"].of(cases(spark, data_dir, study))


def cases_by_region(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cases and severe cases per region, over all years."""
    return SUMMARIES["region"].of(cases(spark, data_dir, study))


def cases_by_severity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cases per clinical severity."""
    return SUMMARIES["severity"].of(cases(spark, data_dir, study))


def cases_by_age_band(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cases per age band."""
    return SUMMARIES["age_band"].of(cases(spark, data_dir, study))


def cases_by_sex(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cases per sex."""
    return SUMMARIES["sex"].of(cases(spark, data_dir, study))


def cases_by_region_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count cases per region and year, omitting combinations with no cases."""
    return SUMMARIES["region_year"].of(cases(spark, data_dir, study))


def monthly_cases(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count national and regional cases per month, assigning each week to its starting month."""
    return series.national_and_regional_monthly_counts(cases(spark, data_dir, study))


def dashboard_cube(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Precompute totals for every combination of the dashboard's five filters."""
    return summaries.build_filter_cube(cases(spark, data_dir, study))


def geography_drilldown(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Break down yearly cases from nation to district, with each place's share of its parent."""
    return summaries.place_drilldown(cases(spark, data_dir, study))


def region_year_heatmap(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the zero-filled region-by-year heat map, with share of the yearly total and trend."""
    return summaries.region_year_grid(cases(spark, data_dir, study), study)


def severity_by_age_and_sex(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Break down cases and severe cases by region, age band and sex."""
    return summaries.demographic_severity(cases(spark, data_dir, study))


def age_quartiles_approx(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute patient age quartiles per region, year and severity."""
    return summaries.age_quartiles(
        cases(spark, data_dir, study), ["region", "year", "severity"]
    )


def top_region_weights(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select the most affected regions and weight each by its share of their combined cases."""
    return leaders.region_weights(cases(spark, data_dir, study), study.leading_regions)


def top_districts_by_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the top five districts by case count for each region and year."""
    return leaders.top_districts(cases(spark, data_dir, study))


def epicentre_by_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each year's top region by case count, and flag the years in which it changed."""
    return leaders.top_region_by_year(cases(spark, data_dir, study))


def affected_localities_approx(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of localities with cases per region."""
    raw = table(spark, data_dir, "notifications")
    return localities.estimate_affected_localities(
        localities.locality_cases(raw, study)
    )


def hotspot_localities_approx(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find localities with at least 0.1% of all cases, to target vector control."""
    raw = table(spark, data_dir, "notifications")
    return localities.find_hotspots(localities.locality_cases(raw, study))
