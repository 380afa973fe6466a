"""Build the monthly climate panel, its weighted national average and its anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.numeric import round_float_noise, deterministic_sum
from epitide.functions.parsing import finite_or_null
from epitide.functions.periods import MONTHS_PER_YEAR, month_from_month_key
from epitide.operators.counts import REGION_KEYS, monthly_counts
from epitide.schemas import CLIMATE_SCHEMA, CLIMATE_MEASURES, require_columns


def is_calendar_month() -> Column:
    """Return whether a reading's month is valid. Providers encode annual summaries as month 13."""
    year_month = F.col("year_month")
    return (year_month > 0) & month_from_month_key(year_month).between(
        1, MONTHS_PER_YEAR
    )


def build_climate_panel(readings: DataFrame) -> DataFrame:
    """Return one row per region and month with the mean of its finite readings."""
    require_columns(readings, CLIMATE_SCHEMA, "the climate readings")
    return (
        readings.filter(is_calendar_month())
        .groupBy("region", "year_month")
        .agg(
            *(
                F.avg(finite_or_null(F.col(name))).alias(name)
                for name in CLIMATE_MEASURES
            ),
            F.count("*").alias("source_rows"),
        )
    )


def join_cases_with_readings(fact: DataFrame, readings: DataFrame) -> DataFrame:
    """Join monthly case counts to every raw reading for the same region and month."""
    return (
        monthly_counts(fact, REGION_KEYS)
        .join(readings, ["region", "year_month"])
        .select(
            "region",
            "year_month",
            "cases",
            *(finite_or_null(F.col(name)).alias(name) for name in CLIMATE_MEASURES),
        )
    )


def _filter_to_top_regions(panel: DataFrame, weights: DataFrame) -> DataFrame:
    """Inner join the panel to ``weights``, a top-k result that is small enough to broadcast."""
    top_regions = weights.withColumn(
        "regions_chosen", F.count("*").over(Window.partitionBy())
    )
    return panel.join(F.broadcast(top_regions), "region")


def pivot_climate_by_rank(
    panel: DataFrame, weights: DataFrame, num_ranks: int
) -> DataFrame:
    """Pivot to one row per month, with a ``<measure>_<rank>`` column per measure and top region."""
    pivot_columns = (
        F.max(F.when(F.col("region_rank") == rank, F.col(name))).alias(f"{name}_{rank}")
        for name in CLIMATE_MEASURES
        for rank in range(1, num_ranks + 1)
    )
    return (
        _filter_to_top_regions(panel, weights).groupBy("year_month").agg(*pivot_columns)
    )


def weighted_national_climate(
    panel: DataFrame, weights: DataFrame, rescale: bool = False
) -> DataFrame:
    """Compute the monthly national climate as the weighted mean of the top regions.

    A measure is null for a month if any of those regions is missing it, because the remaining
    regions have different climates. With ``rescale``, the weights are instead renormalized over
    the regions that have a value.
    """

    def weighted_mean(name: str) -> Column:
        value, weight = F.col(name), F.col("weight")
        mean = F.try_divide(
            deterministic_sum(weight * value),
            deterministic_sum(F.when(value.isNotNull(), weight)),
        )
        clamped_mean = F.least(F.greatest(mean, F.min(value)), F.max(value))
        min_regions = F.lit(1) if rescale else F.max("regions_chosen")
        return F.when(F.count(value) >= min_regions, clamped_mean).alias(name)

    return (
        _filter_to_top_regions(panel, weights)
        .groupBy("year_month")
        .agg(
            *map(weighted_mean, CLIMATE_MEASURES),
            F.count("*").cast("int").alias("regions_present"),
        )
    )


def compute_anomalies(panel: DataFrame) -> DataFrame:
    """Compute each monthly measure's deviation from the region's mean for that calendar month."""
    month_window = Window.partitionBy(
        "region", "measure", month_from_month_key(F.col("year_month"))
    )
    return (
        panel.unpivot(
            ["region", "year_month"], list(CLIMATE_MEASURES), "measure", "observed"
        )
        .filter(F.col("observed").isNotNull())
        .withColumns(
            {
                "normal": F.avg("observed").over(month_window),
                "years": F.count("*").over(month_window).cast("int"),
            }
        )
        .withColumn("anomaly", round_float_noise(F.col("observed") - F.col("normal")))
    )
