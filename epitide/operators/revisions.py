"""Track case report versions and reconstruct the counts as of each weekly bulletin."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitide.operators.cleaning import discard_reason, parse_periods, standardize
from epitide.operators.relational import get_latest_rows
from epitide.study import Study

WITHDRAWAL = "WITHDRAW"

# Both columns are null for an initial report. Nulls sort lowest, so any correction supersedes it.
VERSION_COLUMNS = {"corrected_at": "timestamp_ntz", "correction_id": "bigint"}

_GROUP_KEYS = ("geo_code", "year", "week")


def build_report_versions(
    records: DataFrame, season: Study, *passthrough_columns: str
) -> DataFrame:
    """Convert initial reports or corrections to versioned fact rows.

    The ``gone`` soft-delete flag is set if a version withdraws its report or has no valid period.
    """
    change_schema = {**VERSION_COLUMNS, "change_kind": "string"}
    missing_columns = {
        c: F.lit(None).cast(dtype)
        for c, dtype in change_schema.items()
        if c not in records.columns
    }
    parsed = parse_periods(records.withColumns(missing_columns))
    is_deleted = (
        F.col("change_kind").eqNullSafe(WITHDRAWAL) | discard_reason(season).isNotNull()
    )
    return standardize(
        parsed.withColumn("gone", is_deleted),
        ["report_id", *VERSION_COLUMNS, "gone", *passthrough_columns],
    )


def bulletin_history(
    reports: DataFrame,
    corrections: DataFrame,
    season: Study,
    weekday: str = "Wednesday",
) -> DataFrame:
    """Return a row per district, week and bulletin in which the case or severe case count changed.

    A bulletin includes records filed before its date. Each version adds 1 to its group in the
    first bulletin that includes it and subtracts 1 when superseded, so running sums give the counts
    as of every bulletin without building snapshots. Both windows have at most one row per bulletin
    in each partition.
    """
    records = reports.unionByName(corrections, allowMissingColumns=True)
    filed_on = F.coalesce("corrected_at", "reported_at").cast("date")
    versions = build_report_versions(records, season, "reported_at").select(
        *("report_id", *VERSION_COLUMNS, "gone", *_GROUP_KEYS, "is_severe"),
        F.next_day(filed_on, weekday).alias("since"),
    )
    report_window = Window.partitionBy("report_id").orderBy("since")
    effective_versions = (
        get_latest_rows(versions, ["report_id", "since"], list(VERSION_COLUMNS))
        .withColumn("place", F.row_number().over(report_window))
        .filter("place = 1 OR correction_id IS NOT NULL")
        .withColumn("until", F.lead("since").over(report_window))
        .filter("NOT gone")
    )
    deltas = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "bulletin_date", "step"
    )
    bulletin_window = Window.partitionBy(*_GROUP_KEYS).orderBy("bulletin_date")
    return (
        effective_versions.select(*_GROUP_KEYS, "is_severe", deltas)
        .filter(F.col("bulletin_date").isNotNull())
        .groupBy(*_GROUP_KEYS, "bulletin_date")
        .agg(
            F.sum("step").alias("cases_change"),
            F.sum(F.col("step") * F.col("is_severe")).alias("severe_change"),
        )
        .filter("cases_change != 0 OR severe_change != 0")
        .select(
            *_GROUP_KEYS,
            "bulletin_date",
            F.sum("cases_change").over(bulletin_window).alias("cases"),
            F.sum("severe_change").over(bulletin_window).alias("severe_cases"),
            "cases_change",
            F.lead("bulletin_date").over(bulletin_window).alias("superseded_on"),
        )
    )
