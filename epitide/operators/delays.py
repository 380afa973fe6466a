"""Measure reporting delays and nowcast the cases that have not been reported yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.numeric import round_float_noise
from epitide.functions.periods import week_start
from epitide.operators.counts import NATIONAL_KEYS, case_counts, sum_cases_where
from epitide.operators.series import series_window
from epitide.runtime import materialize

# Days from the start of a week to its bulletin cutoff.
BULLETIN_DAYS = 28

# Below this completeness, scaling up a week's count would mostly amplify noise.
MIN_COMPLETENESS = 0.2


def _days_since_week_start(day: Column | str) -> Column:
    return F.datediff(day, week_start(F.col("year"), F.col("week")))


def reporting_delays(
    reports: DataFrame, bulletin_days: int = BULLETIN_DAYS
) -> DataFrame:
    """Count the reports filed before and after the bulletin cutoff, per region and week."""
    delay = _days_since_week_start("reported_at")
    return reports.groupBy("region", "year", "week").agg(
        F.count_if(delay < bulletin_days).alias("on_time"),
        F.count_if(delay >= bulletin_days).alias("late"),
        F.max(delay).alias("max_delay_days"),
        F.avg(delay).alias("mean_delay_days"),
    )


def _estimate_completeness(counts: DataFrame) -> DataFrame:
    """Estimate the fraction of a week's reports filed by each observed ``age_days``.

    Delays are right-truncated: recent weeks cannot show long delays yet. Each delay is therefore
    estimated only from weeks old enough to observe it, and the resulting conditional
    probabilities are multiplied (Lagakos et al., 1988).
    """
    event = F.col("event")
    daily_counts = (
        counts.unpivot("cases", ["delay", "age_days"], "event", "days")
        .groupBy("days")
        .agg(
            sum_cases_where(event == "delay").alias("filed"),
            sum_cases_where(event == "age_days").alias("last_seen"),
        )
    )
    days_window = series_window(NATIONAL_KEYS, "days")
    filed = F.col("filed")
    last_seen = F.col("last_seen")
    risk_set_size = F.sum(filed - last_seen).over(days_window) + last_seen
    longer_delays_window = days_window.rowsBetween(1, Window.unboundedFollowing)
    return daily_counts.withColumn("sooner", 1 - filed / risk_set_size).select(
        F.col("days").alias("age_days"),
        F.coalesce(F.product("sooner").over(longer_delays_window), F.lit(1.0)).alias(
            "completeness"
        ),
    )


def nowcast(reports: DataFrame, as_of: date) -> DataFrame:
    """Return the cases ``reported`` by ``as_of`` and the ``expected`` total, per region and week.

    Reporting delays make recent weeks look like a decline. To correct for this, each count is
    divided by the national ``completeness`` estimate for weeks of the same age.
    """
    known_reports = reports.withColumns(
        {
            "age_days": _days_since_week_start(F.lit(as_of)),
            "delay": F.greatest(_days_since_week_start("reported_at"), F.lit(0)),
        }
    ).filter(F.col("delay") <= F.col("age_days"))
    group_keys = ["region", "year", "week", "age_days"]
    counts = materialize(case_counts(known_reports, *group_keys, "delay"))
    completeness = F.col("completeness")
    meets_min_completeness = round_float_noise(completeness) >= MIN_COMPLETENESS
    expected = F.when(meets_min_completeness, F.col("reported") / completeness)
    return (
        counts.groupBy(*group_keys)
        .agg(F.sum("cases").alias("reported"))
        .join(_estimate_completeness(counts), "age_days")
        .select(*group_keys, "reported", completeness, expected.alias("expected"))
    )
