"""The most affected places: overall, per region and per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitide.operators.counts import (
    NATIONAL_KEYS,
    REGION_KEYS,
    case_counts,
    drop_null_keys,
)
from epitide.operators.relational import argmax
from epitide.operators.series import series_window


def region_weights(fact: DataFrame, count: int) -> DataFrame:
    """The ``count`` regions with most cases, each weighted by its share among them."""
    order = [F.desc("cases"), F.col("region")]
    chosen = (
        case_counts(drop_null_keys(fact, REGION_KEYS), "region")
        .orderBy(*order)
        .limit(count)
    )
    return chosen.select(
        "region",
        F.row_number().over(Window.orderBy(*order)).alias("region_rank"),
        "cases",
        (F.col("cases") / F.sum("cases").over(Window.partitionBy())).alias("weight"),
    )


def top_districts(fact: DataFrame, count: int = 5) -> DataFrame:
    """Each region's ``count`` most affected districts per year, with their share of the region.

    The regional totals are joined on afterwards. That leaves the ranking window free to keep
    only the leaders of each task before its shuffle.
    """
    group = ["region", "year"]
    districts = case_counts(
        drop_null_keys(fact, ["region", "geo_code"]), *group, "geo_code"
    )
    totals = districts.groupBy(*group).agg(F.sum("cases").alias("region_cases"))
    rank = F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc("cases"), "geo_code")
    )
    return (
        districts.withColumn("district_rank", rank)
        .filter(F.col("district_rank") <= count)
        .join(totals, group)
        .select(
            *group,
            "district_rank",
            "geo_code",
            "cases",
            (F.col("cases") / F.col("region_cases")).alias("region_share"),
        )
    )


def top_region_by_year(fact: DataFrame) -> DataFrame:
    """Each year's leading region, and whether it differs from that of the year before."""
    moved = F.coalesce(F.col("previous_region") != F.col("region"), F.lit(False))
    return (
        case_counts(drop_null_keys(fact, REGION_KEYS), "year", "region")
        .groupBy("year")
        .agg(
            argmax("region").alias("region"),
            F.max("cases").alias("cases"),
            (F.max("cases") / F.sum("cases")).alias("year_share"),
        )
        .withColumn(
            "previous_region",
            F.lag("region").over(series_window(NATIONAL_KEYS, "year")),
        )
        .withColumn("moved", moved)
    )
