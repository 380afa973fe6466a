"""Rank regions and districts by a 0-100 weighted score of current cases, total cases and severity."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.labels import bucketize
from epitide.functions.numeric import (
    round_float_noise,
    min_max_scale,
    percentage,
    trend_ratio,
)
from epitide.operators.counts import (
    DISTRICT_KEYS,
    REGION_KEYS,
    sum_cases_where,
    drop_null_keys,
)
from epitide.operators.dimensions import build_conformed_geography
from epitide.operators.relational import add_row_numbers
from epitide.operators.series import series_window, yearly_series
from epitide.runtime import materialize
from epitide.study import DEFAULT_STUDY, Study

# Maximum contribution of each min-max scaled factor to the score.
RISK_WEIGHTS = {"current_burden": 50, "total_burden": 30, "severe_rate": 20}

# Risk levels and their minimum scores.
RISK_LEVELS = (("Crítico", 75), ("Alto", 50), ("Medio", 25))
LOWEST_RISK_LEVEL = "Bajo"

RANKING_COLUMNS = {
    "region": "string",
    "current_cases": "bigint",
    "total_cases": "bigint",
    "severe_pct": "double",
    "trend": "double",
    "score": "double",
    "risk_level": "string",
    "risk_rank": "int",
}


def _aggregate_burden(fact: DataFrame, keys: Sequence[str], year: int) -> DataFrame:
    return (
        drop_null_keys(fact, keys)
        .groupBy(*keys)
        .agg(
            sum_cases_where(F.col("year") == year).alias("current_cases"),
            sum_cases_where(F.col("year") == year - 1).alias("previous_cases"),
            F.sum("cases").alias("total_cases"),
            F.sum("is_severe").alias("total_severe"),
        )
    )


def _with_risk_factors(burden: DataFrame) -> DataFrame:
    """Add the risk factor columns and the display-only metrics.

    Burden is log-transformed so that the largest value does not scale all others to near zero.
    """
    severe = F.col("total_severe")
    cases = F.col("total_cases")
    return burden.withColumns(
        {
            "current_burden": F.log1p("current_cases"),
            "total_burden": F.log1p(cases),
            "severe_rate": percentage(severe, cases, digits=2),
            "severe_pct": percentage(severe, cases, digits=1),
            "trend": trend_ratio(
                F.col("current_cases"), F.col("previous_cases"), digits=1
            ),
        }
    )


def _factor_bounds(
    apply_window: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> Column:
    """Return a struct of the min and max aggregates of each risk factor."""
    return F.struct(
        *(
            apply_window(F.min(factor)).alias(f"min_{factor}")
            for factor in RISK_WEIGHTS
        ),
        *(
            apply_window(F.max(factor)).alias(f"max_{factor}")
            for factor in RISK_WEIGHTS
        ),
    )


def _with_score(
    factors: DataFrame, bounds: Column, weights: Mapping[str, float]
) -> DataFrame:
    weighted_sum = sum(
        min_max_scale(
            F.col(name), F.col(f"extremes.min_{name}"), F.col(f"extremes.max_{name}")
        )
        * weight
        for name, weight in weights.items()
    )
    return (
        factors.withColumn("extremes", bounds)
        .withColumn("score", F.bround(round_float_noise(weighted_sum), 1))
        .withColumn(
            "risk_level", bucketize(F.col("score"), RISK_LEVELS, LOWEST_RISK_LEVEL)
        )
        .drop("extremes", *RISK_WEIGHTS)
    )


def _rank_regions(
    burden: DataFrame, partition_keys: Sequence[str], weights: Mapping[str, float]
) -> DataFrame:
    """Score and rank regions over a window. Each partition holds only one row per region."""
    window = Window.partitionBy(*partition_keys)
    scored = _with_score(
        _with_risk_factors(burden),
        _factor_bounds(lambda agg: agg.over(window)),
        weights,
    )
    rank = F.row_number().over(window.orderBy(F.desc("score"), "region"))
    return scored.withColumn("risk_rank", rank)


def rank_regions(
    fact: DataFrame,
    study: Study = DEFAULT_STUDY,
    weights: Mapping[str, float] = RISK_WEIGHTS,
) -> DataFrame:
    """Return each region's risk score, level and rank. ``trend`` does not affect the score."""
    burden = _aggregate_burden(fact, REGION_KEYS, study.last_year)
    return _rank_regions(burden, (), weights).select(*RANKING_COLUMNS)


def rank_regions_by_year(
    fact: DataFrame,
    study: Study = DEFAULT_STUDY,
    weights: Mapping[str, float] = RISK_WEIGHTS,
) -> DataFrame:
    """Rank regions as of each year end. A positive ``rank_change`` is a move toward rank 1."""
    region_window = series_window(REGION_KEYS, "year")
    burden = yearly_series(fact, REGION_KEYS, study).withColumns(
        {
            "current_cases": F.col("cases"),
            "previous_cases": F.lag("cases", 1, 0).over(region_window),
            "total_cases": F.sum("cases").over(region_window),
            "total_severe": F.sum("severe_cases").over(region_window),
        }
    )
    rank_change = F.lag("risk_rank").over(region_window) - F.col("risk_rank")
    return _rank_regions(burden, ["year"], weights).select(
        "year", *RANKING_COLUMNS, rank_change.alias("rank_change")
    )


def rank_districts(
    fact: DataFrame,
    study: Study = DEFAULT_STUDY,
    weights: Mapping[str, float] = RISK_WEIGHTS,
) -> DataFrame:
    """Return each district's risk score, level, national rank and rank within its region.

    The number of districts grows with the data, so this avoids single-partition windows.
    """
    regions = build_conformed_geography(fact).select("geo_code", "region")
    burden = _aggregate_burden(fact, DISTRICT_KEYS, study.last_year).join(
        regions, "geo_code"
    )
    factors = materialize(_with_risk_factors(burden))
    scored = _with_score(factors, factors.agg(_factor_bounds()).scalar(), weights)
    ranked = add_row_numbers(
        scored, [F.desc("score"), "geo_code"], risk_rank=(), rank_in_region=REGION_KEYS
    )
    return ranked.withColumns(
        {name: F.col(name).cast("int") for name in ("risk_rank", "rank_in_region")}
    ).select("geo_code", *RANKING_COLUMNS, "rank_in_region")
