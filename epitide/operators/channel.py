"""Endemic channel: the expected range of cases for each week of a non-outbreak year.

The quartiles of a week's cases over the baseline years define four zones. A week above the upper
quartile is epidemic (Bortman, 1999, Revista Panamericana de Salud Pública 5(1)).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.labels import first_match
from epitide.functions.periods import WEEKS_PER_YEAR
from epitide.operators.counts import NATIONAL_KEYS, sum_cases_where, weekly_counts
from epitide.operators.relational import argmax
from epitide.operators.series import consecutive_run_id
from epitide.runtime import repartition_by_keys
from epitide.study import DEFAULT_STUDY, Study

# Channel zones, from highest to lowest.
EPIDEMIC = "epidemia"
ALERT = "alerta"
SAFE = "seguridad"
SUCCESS = "exito"

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def classify_zone(cases: Column) -> Column:
    """Classify a count against the p25, p50 and p75 columns. Ties fall in the lower zone."""
    return first_match(
        [
            (cases > F.col("p75"), EPIDEMIC),
            (cases > F.col("p50"), ALERT),
            (cases > F.col("p25"), SAFE),
            (cases <= F.col("p25"), SUCCESS),
        ]
    )


def _weekly_count_arrays(
    fact: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Return one row per series and week 1-52, with a ``counts`` array of cases for ``years``."""
    # Other years are only needed to keep the series in the output, so collapse them to one row.
    periods = {
        name: F.when(F.col("year").isin(*years), F.col(name))
        for name in ("year", "week")
    }
    weekly_df = weekly_counts(fact.withColumns(periods).fillna(0, list(periods)), keys)
    counts = F.array(*(sum_cases_where(F.col("year") == year) for year in years))
    zero_counts = F.array_repeat(F.lit(0).cast("long"), len(years))
    return (
        (repartition_by_keys(weekly_df, *keys) if keys else weekly_df)
        .groupBy(*keys, "week")
        .agg(counts.alias("counts"))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "counts"))).alias(
                "by_week"
            )
        )
        .withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_PER_YEAR))))
        .select(
            *keys,
            "week",
            F.coalesce(F.try_element_at("by_week", "week"), zero_counts).alias(
                "counts"
            ),
        )
    )


def _with_quartiles(df: DataFrame, baseline: Column, length: int) -> DataFrame:
    """Add the quartiles of an array of counts, interpolated and then rounded half to even."""
    sorted_counts = F.col("ranked")

    def quantile(fraction: float) -> Column:
        position = fraction * (length - 1)
        lower = sorted_counts[math.floor(position)]
        upper = sorted_counts[math.ceil(position)]
        return F.rint(lower + (upper - lower) * (position % 1)).cast("long")

    return (
        df.withColumn("ranked", F.sort_array(baseline))
        .withColumns({name: quantile(fraction) for name, fraction in QUARTILES.items()})
        .drop("ranked")
    )


def channel_zones(
    fact: DataFrame, keys: Sequence[str] = NATIONAL_KEYS, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the quartiles, current and previous year's cases, and zone per series and week 1-52."""
    length = study.baseline_length
    counts_df = _weekly_count_arrays(
        fact, keys, [*study.baseline_years(), *study.recent_years]
    )
    previous = F.col("counts")[length]
    current = F.col("counts")[length + 1]
    return _with_quartiles(counts_df, F.slice("counts", 1, length), length).select(
        *keys,
        "week",
        *QUARTILES,
        current.alias("current_cases"),
        previous.alias("previous_cases"),
        classify_zone(current).alias("zone"),
    )


def count_weeks_in_zone(zone_name: str) -> Column:
    """Return an aggregate that counts the weeks in the given zone."""
    return F.count_if(F.col("zone") == zone_name)


def with_epidemic_weeks(zones: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' epidemic week count to all 52 of its rows."""
    count = count_weeks_in_zone(EPIDEMIC).over(Window.partitionBy(*keys))
    return zones.withColumn("epidemic_weeks", count.cast("int"))


def find_epidemic_episodes(zones: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the length, peak and excess cases of each run of consecutive epidemic weeks."""
    return (
        zones.filter(F.col("zone") == EPIDEMIC)
        .withColumn("episode", consecutive_run_id(keys, "week"))
        .groupBy(*keys, "episode")
        .agg(
            F.min("week").alias("start_week"),
            F.max("week").alias("end_week"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("current_cases").alias("cases"),
            F.sum(F.col("current_cases") - F.col("p75")).alias("excess_cases"),
            argmax("week", "current_cases").alias("peak_week"),
        )
        .drop("episode")
    )


def zone_history(
    fact: DataFrame, keys: Sequence[str], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the weeks in each zone per series and year, using that year's own baseline.

    Years whose baseline would start before the study period are excluded. Each week's counts for
    all years are stored in one array, so classifying past years needs no join or extra shuffle.
    """
    # Sort outbreak years last so that every baseline is a contiguous slice of the array.
    years = sorted(study.years, key=lambda year: year in study.outbreak_years)
    year_offsets = [
        [year, years.index(year), years.index(first_baseline_year) + 1]
        for year in study.years
        if (first_baseline_year := study.baseline_years(year)[0]) >= study.first_year
    ]
    if not year_offsets:
        raise ValueError("The study is too short to give any year a full baseline")
    year, year_index, baseline_start = (F.col("replay")[field] for field in range(3))
    weekly_df = (
        _weekly_count_arrays(fact, keys, years)
        .withColumn("replay", F.explode(F.lit(year_offsets)))
        .withColumns(
            {
                "year": year,
                "cases": F.col("counts")[year_index],
                "baseline": F.slice("counts", baseline_start, study.baseline_length),
            }
        )
    )
    zone_labels = {
        "epidemic": EPIDEMIC,
        "alert": ALERT,
        "safe": SAFE,
        "success": SUCCESS,
    }
    return (
        _with_quartiles(weekly_df, F.col("baseline"), study.baseline_length)
        .withColumn("zone", classify_zone(F.col("cases")))
        .groupBy(*keys, "year")
        .agg(
            *(
                count_weeks_in_zone(z).cast("int").alias(f"{name}_weeks")
                for name, z in zone_labels.items()
            ),
            F.min(F.when(F.col("zone") == EPIDEMIC, F.col("week"))).alias(
                "first_epidemic_week"
            ),
        )
    )
