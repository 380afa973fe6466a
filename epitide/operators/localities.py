"""Measure disease spread and find hotspots across localities (villages and neighborhoods)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.functions.parsing import is_digit_code
from epitide.operators.cleaning import build_fact
from epitide.operators.counts import REGION_KEYS
from epitide.operators.series import series_window
from epitide.schemas import require_columns
from epitide.study import DEFAULT_STUDY, Study

LOCALITY_CODE_DIGITS = 10

# 2**14 HyperLogLog registers have a standard error of 0.8% and take 16 KiB at most.
_SKETCH_PRECISION = 14


def locality_cases(raw: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build fact rows with a ``locality_code`` column, excluding invalid or placeholder codes."""
    require_columns(raw, ["locality_code"], "the notifications")
    valid_df = raw.filter(is_digit_code(F.col("locality_code"), LOCALITY_CODE_DIGITS))
    return build_fact(valid_df, study, carry=["locality_code"])


def estimate_affected_localities(cases: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct localities per region.

    Each region and year is aggregated into one HyperLogLog sketch. The cumulative count merges
    the sketches, so the locality codes themselves are never shuffled.
    """
    cumulative_sketch = F.hll_union_agg("sketch").over(
        series_window(REGION_KEYS, "year")
    )
    return (
        cases.groupBy("region", "year")
        .agg(
            F.sum("cases").alias("cases"),
            F.hll_sketch_agg("locality_code", _SKETCH_PRECISION).alias("sketch"),
        )
        .select(
            "region",
            "year",
            "cases",
            F.hll_sketch_estimate("sketch").alias("localities"),
            F.hll_sketch_estimate(cumulative_sketch).alias("localities_so_far"),
        )
    )


def find_hotspots(cases: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the localities that account for at least ``1 / share_denominator`` of all cases.

    Per-locality counts are partially aggregated before the shuffle and reused for the total, so
    the exact result takes one scan. A frequent-items sketch would need a second scan for its counts.
    """
    counts = cases.groupBy("locality_code").agg(F.sum("cases").alias("estimated_cases"))
    total_cases = counts.agg(F.sum("estimated_cases")).scalar()
    return counts.withColumn("total_cases", total_cases).filter(
        F.col("estimated_cases") * share_denominator >= F.col("total_cases")
    )
