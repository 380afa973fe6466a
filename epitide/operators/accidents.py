"""Clean a spreadsheet export of road accidents and summarise it for a dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.functions.parsing import parse_count, parse_date, tidy
from epitide.operators.counts import total
from epitide.schemas import ACCIDENT_SCHEMA, require_columns

REPORT_YEAR = 2022

CLEAN_COLUMNS = {
    "accident_id": "bigint",
    "accident_date": "date",
    "state_name": "string",
    "deaths": "int",
    "injured": "int",
    "casualties": "bigint",
}


def clean_accidents(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and parse the raw rows, recording each row's occurrence count in ``copies``.

    Rows are duplicates only if all raw columns match. They are compared by a SHA-256 digest of
    the whole row, which keeps the long free-text fields out of the shuffle.
    """
    require_columns(raw_df, ACCIDENT_SCHEMA, "the accident export")
    state = tidy("state_name")
    return (
        raw_df.withColumn("digest", F.unhex(F.sha2(F.to_json(F.struct("*")), 256)))
        .groupBy(
            "digest",
            "accident_id",
            parse_date(F.col("occurred_on")).alias("accident_date"),
            F.when(state != "", state).alias("state_name"),
            parse_count(F.col("deaths")).alias("deaths"),
            parse_count(F.col("injured")).alias("injured"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("casualties", F.col("deaths").cast("long") + F.col("injured"))
        .select(*CLEAN_COLUMNS, "copies")
    )


def cleaning_metrics() -> list[Column]:
    """Return aggregates counting rows, duplicates removed, and missing or unparseable values."""
    return [
        total("copies").alias("rows_read"),
        total(F.col("copies") - 1).alias("repeated_rows"),
        F.count("*").alias("rows_kept"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"unreadable_{name}")
            for name in ("accident_date", "state_name", "deaths", "injured")
        ),
    ]


def accident_indicators(accidents: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Aggregate a year's accidents, deaths and mean casualties by ``level``: total, month, state."""
    month_state_df = (
        accidents.filter(F.year("accident_date") == year)
        .groupBy(F.month("accident_date").alias("month"), "state_name")
        .agg(
            F.count("*").alias("accidents"),
            F.sum("deaths").alias("deaths"),
            F.sum("casualties").alias("casualties"),
            F.count("casualties").alias("known"),
        )
    )
    # Grouping sets return no rows on empty input, but a year with no accidents needs a total row.
    placeholder_df = accidents.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).cast("long").alias("accidents")
    )
    level = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("state_name") == 0, "state")
        .otherwise("total")
    )
    return (
        month_state_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupingSets([[], ["month"], ["state_name"]], "month", "state_name")
        .agg(
            level.alias("level"),
            total("accidents").alias("accidents"),
            total("deaths").alias("deaths"),
            F.try_divide(F.sum("casualties"), F.sum("known")).alias("mean_casualties"),
        )
        .filter((F.col("level") == "total") | (F.col("accidents") > 0))
        .select(
            "level", "month", "state_name", "accidents", "deaths", "mean_casualties"
        )
    )
