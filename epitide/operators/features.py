"""Feature engineering: seasonal terms, lags, the log target and the train/test split.

Lags are computed over the full series before it is split, so test rows keep their history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.periods import (
    MONTHS_PER_YEAR,
    WEEKS_PER_YEAR,
    cyclical_features,
    month_from_month_key,
    year_from_month_key,
)
from epitide.operators.climate import weighted_national_climate
from epitide.operators.counts import NATIONAL_KEYS, REGION_KEYS, monthly_counts
from epitide.operators.leaders import region_weights
from epitide.operators.series import series_window, monthly_series, with_lags
from epitide.schemas import CLIMATE_MEASURES
from epitide.study import DEFAULT_STUDY, Study

WEEKLY_LAGS = (1, 2, 4, 52)
MONTHLY_LAGS = (1, 2, 3, 12)

# Feature columns for each model family.
WEEKLY_INPUTS = ("week", "sin_week", "cos_week", "lag1", "lag2", "lag4", "lag52")
BASE_INPUTS = ("sin_month", "cos_month", "lag1", "lag2", "lag3", "lag12")
EXOGENOUS_INPUTS = (*CLIMATE_MEASURES, "precipitation_lag1", "precipitation_lag2")
CLIMATE_INPUTS = (*BASE_INPUTS, *EXOGENOUS_INPUTS, "temperature_lag1", "humidity_lag1")
LAGGED_CLIMATE_INPUTS = tuple(
    name for name in CLIMATE_INPUTS if name not in CLIMATE_MEASURES
)
REGIONAL_INPUTS = (
    *BASE_INPUTS,
    *CLIMATE_MEASURES,
    "precipitation_lag1",
    "temperature_lag1",
)

# Minimum row counts required to fit a per-series model.
MIN_TRAIN_ROWS = 24
MIN_TEST_ROWS = 6

_HASH_BUCKETS = 1 << 30


def is_train() -> Column:
    """Check whether a row is in the training set."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Check whether a row is in the test set."""
    return F.col("split") == "test"


def out_of_time_split(year: Column, study: Study) -> Column:
    """Label rows ``train`` before the study's last year and ``test`` otherwise."""
    return F.when(year < study.last_year, "train").otherwise("test")


def with_month_split(df: DataFrame, study: Study) -> DataFrame:
    """Add the out-of-time ``split`` to monthly rows."""
    return df.withColumn(
        "split", out_of_time_split(year_from_month_key(F.col("year_month")), study)
    )


def random_split(row_key: Sequence[str], test_fraction: float, seed: int) -> Column:
    """Label rows ``test`` with the given probability, hashing the key so row order has no effect."""
    normalized_hash = (
        F.pmod(F.xxhash64(*row_key, F.lit(seed)), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )
    return F.when(normalized_hash < test_fraction, "test").otherwise("train")


def weekly_inputs(
    series: DataFrame, keys: Sequence[str] = NATIONAL_KEYS, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build features from weekly counts. The first year of each series is used only for lags."""
    seasonal = series.select(*keys, "year", "week", "cases").withColumns(
        cyclical_features(F.col("week"), WEEKS_PER_YEAR, "week")
    )
    return (
        with_lags(seasonal, series_window(keys, "year", "week"), {"cases": WEEKLY_LAGS})
        .dropna()
        .withColumns(
            {
                "target": F.log1p("cases"),
                "split": out_of_time_split(F.col("year"), study),
            }
        )
    )


def monthly_inputs(
    series: DataFrame, keys: Sequence[str], **covariate_lags: Sequence[int]
) -> DataFrame:
    """Add seasonal terms, case lags and covariate lags, then drop rows containing nulls."""
    seasonal = series.withColumns(
        cyclical_features(
            month_from_month_key(F.col("year_month")), MONTHS_PER_YEAR, "month"
        )
    )
    lags = {"cases": MONTHLY_LAGS, **covariate_lags}
    return with_lags(seasonal, series_window(keys, "year_month"), lags).dropna()


def national_monthly_inputs(
    fact: DataFrame, panel: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build national monthly features from cases, case-weighted climate and lags of both."""
    climate = weighted_national_climate(
        panel, region_weights(fact, study.leading_regions)
    )
    series = monthly_counts(fact).join(climate, "year_month")
    lagged_measures = ("precipitation", "temperature", "humidity")
    return monthly_inputs(
        series, NATIONAL_KEYS, **dict.fromkeys(lagged_measures, (1, 2))
    ).select(
        "year_month",
        "cases",
        *CLIMATE_MEASURES,
        year_from_month_key(F.col("year_month")).alias("year"),
        month_from_month_key(F.col("year_month")).alias("month"),
        *BASE_INPUTS,
        *(f"{measure}_lag{lag}" for lag in (1, 2) for measure in lagged_measures),
    )


def lagged_climate_inputs(
    fact: DataFrame, panel: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build national monthly features known before each month starts, and add the ``split``.

    The series is gap-filled, so lags are in calendar months. Regions are selected and weighted
    on the training years only, to avoid leakage. When readings are missing, the weights are
    rescaled over the regions that have one, falling back to the training mean for that calendar
    month. A month therefore does not need its own climate data.
    """
    weights = region_weights(
        fact.filter(F.col("year") < study.last_year), study.leading_regions
    )
    series = (
        with_month_split(monthly_series(fact, NATIONAL_KEYS, study), study)
        .join(
            weighted_national_climate(panel, weights, rescale=True),
            "year_month",
            "left",
        )
        .withColumns(_impute_climate_columns(NATIONAL_KEYS))
    )
    lagged = with_lags(
        series,
        series_window(NATIONAL_KEYS, "year_month"),
        dict.fromkeys(CLIMATE_MEASURES, (1, 2)),
    )
    climate_lag_columns = [
        name for name in LAGGED_CLIMATE_INPUTS if name not in BASE_INPUTS
    ]
    return monthly_inputs(
        lagged.select("year_month", "cases", "split", *climate_lag_columns),
        NATIONAL_KEYS,
    )


def _impute_climate_columns(keys: Sequence[str]) -> dict[str, Column]:
    calendar_month_window = Window.partitionBy(
        *keys, month_from_month_key(F.col("year_month"))
    )
    return {
        name: F.coalesce(
            name, F.avg(F.when(is_train(), F.col(name))).over(calendar_month_window)
        )
        for name in CLIMATE_MEASURES
    }


def regional_monthly_inputs(
    fact: DataFrame, panel: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build per-region monthly features from cases, climate and their lags, and add the ``split``."""
    series = (
        monthly_counts(fact, REGION_KEYS)
        .join(panel, ["region", "year_month"])
        .select("region", "year_month", "cases", *CLIMATE_MEASURES)
    )
    features = monthly_inputs(series, REGION_KEYS, precipitation=[1], temperature=[1])
    return with_month_split(features, study)


def gap_free_regional_inputs(
    fact: DataFrame, panel: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build a complete monthly series for each region that has both cases and climate data.

    Intended for models that cannot handle gaps. A missing reading is imputed with the region's
    mean for that calendar month in the training years, and stays null if there is none.
    """
    series = (
        with_month_split(
            monthly_series(fact, REGION_KEYS, study, whole_study=True), study
        )
        .join(panel.select("region").distinct(), "region", "left_semi")
        .join(panel, ["region", "year_month"], "left")
        .withColumns(_impute_climate_columns(REGION_KEYS))
    )
    return with_lags(
        series, series_window(REGION_KEYS, "year_month"), {"precipitation": (1, 2)}
    )


def filter_eligible_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the series with enough training and test rows for a per-series model."""
    window = Window.partitionBy(*keys)
    is_eligible = _has_enough_rows(
        F.count_if(is_train()).over(window), F.count_if(is_test()).over(window)
    )
    return df.withColumn("eligible", is_eligible).filter("eligible").drop("eligible")


def compute_eligibility(
    fact: DataFrame, keys: Sequence[str], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each series' observed months after the lag warm-up, and flag whether it is eligible."""
    warm_up_months = max(MONTHLY_LAGS)
    usable_rows = F.greatest(F.count("*") - warm_up_months, F.lit(0))
    train_rows = F.greatest(F.count_if(is_train()) - warm_up_months, F.lit(0))
    return (
        with_month_split(monthly_counts(fact, keys), study)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("observed_months"),
            train_rows.alias("train_rows"),
            (usable_rows - train_rows).alias("test_rows"),
            _has_enough_rows(train_rows, usable_rows - train_rows).alias("eligible"),
        )
    )


def _has_enough_rows(train_rows: Column, test_rows: Column) -> Column:
    return (train_rows >= MIN_TRAIN_ROWS) & (test_rows >= MIN_TEST_ROWS)
