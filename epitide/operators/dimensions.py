"""Build and query the dimension tables of the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.functions.parsing import is_valid_name
from epitide.functions.periods import period_key
from epitide.operators.counts import DISTRICT_KEYS, case_counts, drop_null_keys
from epitide.operators.relational import nulls_last_sort_fields
from epitide.schemas import PLACE_COLUMNS, PLACE_NAME_COLUMNS

TIME_COLUMNS = {"period_key": "string", "year": "int", "week": "int"}
GEOGRAPHY_COLUMNS = dict.fromkeys(PLACE_COLUMNS, "string")
CONFORMED_COLUMNS = {
    **dict.fromkeys(("geo_code", *PLACE_NAME_COLUMNS), "string"),
    "spellings": "bigint",
    "cases": "bigint",
}


def has_valid_place_names() -> Column:
    """Check that the region, province and district names are all present and not corrupted."""
    return reduce(and_, (is_valid_name(F.col(name)) for name in PLACE_NAME_COLUMNS))


def build_time_dimension(fact: DataFrame) -> DataFrame:
    """Return one row per week with cases, so at most 53 rows per study year."""
    weeks = fact.select("year", "week").distinct()
    key = period_key(F.col("year"), F.col("week"))
    return weeks.select(key.alias("period_key"), "year", "week")


def build_geography_dimension(fact: DataFrame) -> DataFrame:
    """Return the distinct combinations of place names and district code."""
    return fact.select(*PLACE_COLUMNS).distinct()


def build_conformed_geography(fact: DataFrame) -> DataFrame:
    """Deduplicate geography to one row per district code, so joins on the code never fan out.

    The canonical spelling is chosen by validity, then highest case count, then ascending name.
    """
    sort_key = F.struct(
        (~has_valid_place_names()).alias("damaged"),
        (-F.col("cases")).alias("rarity"),
        *(
            field
            for name in PLACE_NAME_COLUMNS
            for field in nulls_last_sort_fields(name)
        ),
    )
    return (
        case_counts(drop_null_keys(fact, DISTRICT_KEYS), *PLACE_COLUMNS)
        .groupBy("geo_code")
        .agg(
            F.min(sort_key).alias("best"),
            F.count("*").alias("spellings"),
            F.sum("cases").alias("cases"),
        )
        .select(
            "geo_code",
            *(f"best.{name}" for name in PLACE_NAME_COLUMNS),
            "spellings",
            "cases",
        )
    )


def star_query(
    fact: DataFrame,
    time_dim: DataFrame,
    geography_dim: DataFrame,
    by: Sequence[str],
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Aggregate ``cases`` and ``districts`` by fact and dimension attributes.

    The fact is pre-aggregated to its dimension keys, so hot districts do not skew the joins.
    The ``years`` filter is also applied to the fact to enable partition pruning.

    Args:
        time_dim: The time dimension, which supplies ``year`` and ``week``.
        geography_dim: The conformed geography dimension, which supplies the place names.
    """
    if years is not None:
        fact, time_dim = (
            df.filter(F.col("year").isin(*years)) for df in (fact, time_dim)
        )
    fact_columns = [name for name in by if name not in (*TIME_COLUMNS, *PLACE_COLUMNS)]
    return (
        case_counts(fact, "period_key", "geo_code", *fact_columns)
        .join(F.broadcast(time_dim), "period_key")
        .join(geography_dim.select(*PLACE_COLUMNS), "geo_code")
        .groupBy(*by)
        .agg(
            F.sum("cases").alias("cases"),
            F.count_distinct("geo_code").alias("districts"),
        )
    )
