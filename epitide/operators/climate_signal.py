"""Correlate climate anomalies with later case anomalies and estimate attributable cases."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.numeric import round_float_noise, integer_divide
from epitide.functions.periods import (
    month_from_month_key,
    month_ordinal,
    year_from_month_key,
)
from epitide.operators.climate import compute_anomalies
from epitide.operators.counts import (
    DISTRICT_KEYS,
    REGION_KEYS,
    case_counts,
    case_month,
    sum_cases_where,
    drop_null_keys,
    monthly_counts,
)
from epitide.operators.dimensions import build_conformed_geography
from epitide.operators.series import fill_missing_months, monthly_series
from epitide.runtime import materialize
from epitide.schemas import CLIMATE_MEASURES, PLACE_COLUMNS
from epitide.study import DEFAULT_STUDY, Study

MIN_PAIRS = 3
OUTBREAK_QUANTILE = 0.75
_Z_95 = 1.96


def _case_anomalies(
    monthly_df: DataFrame, keys: Sequence[str], study: Study
) -> DataFrame:
    """Return log cases minus their calendar-month mean, for every month of the study."""
    log_cases = F.log1p("cases")
    seasonal_mean = F.avg(log_cases).over(
        Window.partitionBy(*keys, month_from_month_key(F.col("year_month")))
    )
    return fill_missing_months(monthly_df, keys, study, whole_study=True).select(
        *keys,
        month_ordinal(F.col("year_month")).alias("case_month"),
        round_float_noise(log_cases - seasonal_mean).alias("case_anomaly"),
    )


def _lead_correlations(
    case_anomalies: DataFrame,
    panel: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    leads: Sequence[int],
) -> DataFrame:
    """Correlate case anomalies with lagged regional weather, per series, measure and lead.

    The lagged anomalies are pivoted into columns on the small climate table, so each series joins
    with one row per month. The join key includes the month, so large regions do not cause skew.
    """
    signals = {
        f"{measure}_{lead}": (measure, lead)
        for measure, lead in product(measures, leads)
    }

    def lagged_anomaly(name: str) -> Column:
        measure, lead = signals[name]
        matches_signal = (F.col("measure") == measure) & (F.col("lead") == lead)
        return F.max(F.when(matches_signal, F.col("anomaly"))).alias(name)

    def correlation(name: str) -> Column:
        x, (measure, lead) = F.col(name), signals[name]
        y = F.when(x.isNotNull(), F.col("case_anomaly"))
        is_defined = (
            (F.count(x) >= MIN_PAIRS) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        )
        pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(lead).alias("lead_months"),
            F.count(x).alias("pairs"),
            F.when(is_defined, round_float_noise(pearson)).alias("correlation"),
        )

    target_month = (month_ordinal(F.col("year_month")) + F.col("lead")).alias(
        "case_month"
    )
    weather_df = (
        compute_anomalies(panel)
        .withColumn("lead", F.explode(F.lit(list(leads))))
        .groupBy("region", target_month)
        .agg(*map(lagged_anomaly, signals))
    )
    return (
        case_anomalies.join(weather_df, ["region", "case_month"], "left")
        .groupBy(*keys)
        .agg(F.array(*map(correlation, signals)).alias("signals"))
        .select(*keys, F.inline("signals"))
    )


def regional_climate_correlations(
    fact: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
    leads: Sequence[int] = (0, 1, 2, 3),
) -> DataFrame:
    """Correlate each measure's anomaly with later cases, for each region with climate data."""
    anomalies_df = _case_anomalies(
        monthly_counts(fact, REGION_KEYS), REGION_KEYS, study
    ).join(panel.select("region").distinct(), "region", "left_semi")
    return _lead_correlations(anomalies_df, panel, REGION_KEYS, CLIMATE_MEASURES, leads)


def best_district_leads(
    fact: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
    measures: Sequence[str] = ("precipitation", "humidity"),
    leads: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return the lead with the highest regional weather correlation per district and measure."""
    place_counts = case_counts(
        drop_null_keys(fact.drop("is_severe"), DISTRICT_KEYS),
        *PLACE_COLUMNS,
        case_month(),
    )
    place_counts = materialize(place_counts)
    region_lookup = build_conformed_geography(place_counts).select("geo_code", "region")
    monthly_df = case_counts(place_counts, *DISTRICT_KEYS, "year_month")
    anomalies_df = _case_anomalies(monthly_df, DISTRICT_KEYS, study).join(
        region_lookup, "geo_code"
    )
    best_lead = F.max_by(
        F.struct("lead_months", "pairs", "correlation"),
        F.struct("correlation", (-F.col("lead_months")).alias("shortness")),
    )
    return (
        _lead_correlations(anomalies_df, panel, ["geo_code", "region"], measures, leads)
        .filter(F.col("correlation").isNotNull())
        .groupBy("geo_code", "measure", "region")
        .agg(best_lead.alias("best"))
        .select("geo_code", "measure", "region", "best.*")
    )


def _months_with_lagged_weather(
    fact: DataFrame, panel: DataFrame, study: Study, measures: Sequence[str], lead: int
) -> DataFrame:
    """Inner join regional monthly cases to the weather anomalies from ``lead`` months earlier.

    ``outbreak`` flags a month above the upper quartile for its calendar month. ``exposed`` flags
    a month whose lagged weather was above normal in all ``measures``.
    """
    ordinal = month_ordinal(F.col("year_month"))
    month_window = Window.partitionBy(
        "region", month_from_month_key(F.col("year_month"))
    )
    threshold = F.percentile("cases", OUTBREAK_QUANTILE).over(month_window)
    monthly_df = monthly_series(fact, REGION_KEYS, study, whole_study=True).withColumns(
        {"case_month": ordinal, "outbreak": F.col("cases") > threshold}
    )
    weather_df = (
        compute_anomalies(panel)
        .groupBy("region", (ordinal + lead).alias("case_month"))
        .agg(
            *(
                F.max(F.when(F.col("measure") == m, F.col("anomaly"))).alias(m)
                for m in measures
            )
        )
        .dropna(subset=list(measures))
        .withColumn("exposed", reduce(and_, (F.col(m) > 0 for m in measures)))
    )
    return monthly_df.join(weather_df, ["region", "case_month"])


def early_warning_skill(
    fact: DataFrame, panel: DataFrame, study: Study = DEFAULT_STUDY, lead: int = 1
) -> DataFrame:
    """Evaluate above-normal precipitation and humidity as an outbreak alert, per region."""
    alert = F.col("exposed")
    outbreak = F.col("outbreak")
    hits = F.col("hits")
    return (
        _months_with_lagged_weather(
            fact, panel, study, ("precipitation", "humidity"), lead
        )
        .groupBy("region")
        .agg(
            F.count_if(alert & outbreak).alias("hits"),
            F.count_if(alert & ~outbreak).alias("false_alarms"),
            F.count_if(~alert & outbreak).alias("misses"),
            F.count_if(~alert & ~outbreak).alias("quiet"),
        )
        .withColumns(
            {
                "sensitivity": F.try_divide(hits, hits + F.col("misses")),
                "hit_share": F.try_divide(hits, hits + F.col("false_alarms")),
            }
        )
    )


def _with_trend(monthly_df: DataFrame) -> DataFrame:
    """Add ``trend``, the region's growth factor for the year, fitted on unexposed months.

    Years are centred within each calendar month so that seasonality does not distort the slope.
    """
    unexposed_year = F.when(~F.col("exposed"), F.col("study_year"))
    month_window = Window.partitionBy(
        "region", month_from_month_key(F.col("year_month"))
    )
    growth_rate = F.regr_slope(F.log1p("cases"), "centred_year").over(
        Window.partitionBy("region")
    )
    centred_df = monthly_df.withColumn(
        "centred_year", unexposed_year - F.avg(unexposed_year).over(month_window)
    )
    return centred_df.withColumn(
        "trend", F.exp(F.coalesce(growth_rate, F.lit(0.0)) * F.col("study_year"))
    )


def _spell_rate_ratios(monthly_df: DataFrame, era_years: int) -> DataFrame:
    """Return each region's counts, pooled ``rate_ratio`` and multiplicative 95% ``margin``.

    The ratio is pooled over strata of calendar month and era (Mantel and Haenszel, 1959). Its
    variance is estimated from the variation between strata, because outbreak counts are heavily
    overdispersed relative to a Poisson distribution.
    """
    exposed = F.col("exposed")
    outbreak = F.col("outbreak")
    trend = F.col("trend")
    count_exprs = {
        "months": F.count("*"),
        "spell_months": F.count_if(exposed),
        "outbreak_cases": sum_cases_where(outbreak),
        "outbreak_cases_after_spell": sum_cases_where(outbreak & exposed),
    }
    exposed_weight = F.sum(F.when(exposed, trend).otherwise(0.0)) / F.sum(trend)
    era = integer_divide(F.col("study_year"), era_years)
    strata = monthly_df.groupBy(
        "region", month_from_month_key(F.col("year_month")), era
    ).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        (sum_cases_where(exposed) * (1 - exposed_weight)).alias("after"),
        (sum_cases_where(~exposed) * exposed_weight).alias("other"),
    )

    exposed_term = F.col("after")
    unexposed_term = F.col("other")
    window = Window.partitionBy("region")
    exposed_share, unexposed_share = (
        F.try_divide(x, F.sum(x).over(window)) for x in (exposed_term, unexposed_term)
    )
    num_strata = F.count_if(exposed_term + unexposed_term > 0)
    variance = F.sum(F.col("influence") ** 2) * F.try_divide(num_strata, num_strata - 1)
    return (
        strata.withColumn("influence", exposed_share - unexposed_share)
        .groupBy("region")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.try_divide(F.sum(exposed_term), F.sum(unexposed_term)).alias(
                "rate_ratio"
            ),
            F.exp(F.sqrt(variance) * _Z_95).alias("margin"),
        )
    )


def outbreak_attribution(
    fact: DataFrame,
    panel: DataFrame,
    study: Study = DEFAULT_STUDY,
    lead: int = 1,
    era_years: int = 5,
) -> DataFrame:
    """Estimate each region's outbreak cases attributable to warm, wet spells.

    A month is exposed if temperature and precipitation were both above normal ``lead`` months
    earlier. Comparisons are stratified by calendar month and era of ``era_years``, and adjusted
    for the region's growth, so neither seasonality nor the long-term trend confounds the estimate.

    The attributable fraction ``1 - 1 / rate_ratio``, floored at zero, is applied to the outbreak
    cases in exposed months and reported with an approximate 95% confidence interval. Estimates
    are null where there is too little data to compare. Months with missing weather are excluded.
    This measures association, not causation.
    """
    monthly_df = _months_with_lagged_weather(
        fact, panel, study, ("temperature", "precipitation"), lead
    )
    monthly_df = monthly_df.withColumn(
        "study_year", year_from_month_key(F.col("year_month")) - study.first_year
    )

    def attributable_cases(ratio: Column) -> Column:
        fraction = F.when(ratio > 1, 1 - 1 / ratio).when(ratio.isNotNull(), 0.0)
        return fraction * F.col("outbreak_cases_after_spell")

    ratio = F.col("rate_ratio")
    margin = F.col("margin")
    estimates = {
        "attributable_cases": attributable_cases(ratio),
        "attributable_low": attributable_cases(ratio / margin),
        "attributable_high": attributable_cases(ratio * margin),
        "attributable_share": F.try_divide(
            attributable_cases(ratio), F.col("outbreak_cases")
        ),
    }
    return (
        _spell_rate_ratios(_with_trend(monthly_df), era_years)
        .withColumns(estimates)
        .drop("margin")
    )
