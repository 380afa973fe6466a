"""Upsert new and renamed districts from incoming reports into the geography dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.operators.counts import DISTRICT_KEYS, drop_null_keys
from epitide.operators.dimensions import (
    build_conformed_geography,
    has_valid_place_names,
)
from epitide.operators.relational import get_latest_rows
from epitide.schemas import PLACE_COLUMNS, PLACE_NAME_COLUMNS
from epitide.sources.batches import KeyedTable
from epitide.sources.outputs import OutputFolder
from epitide.streaming.progress import run_available_now

# Identify the source report of a row's names. Null for archive rows, which gives them the lowest version.
_SOURCE_COLUMNS = {"reported_at": "timestamp_ntz", "source_report_id": "bigint"}
_DIMENSION_COLUMNS = {
    **dict.fromkeys(("geo_code", *PLACE_NAME_COLUMNS), "string"),
    **_SOURCE_COLUMNS,
    "status": "string",
}


def geography_table(out: OutputFolder, archive: DataFrame) -> KeyedTable:
    """Return the geography dimension table. The archive is only read to initialize it."""
    path = out.location("current_geography")
    table = KeyedTable(
        out.spark,
        path,
        _DIMENSION_COLUMNS,
        DISTRICT_KEYS,
        version=list(_SOURCE_COLUMNS),
    )
    null_source_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in _SOURCE_COLUMNS.items()
    }
    initial_df = build_conformed_geography(archive).withColumns(
        {**null_source_columns, "status": F.lit("unchanged")}
    )
    table.replace(0, initial_df)
    return table


def upsert_geography(table: KeyedTable, reports: DataFrame) -> None:
    """Upsert each district's names from its latest report with valid place names.

    ``status`` is relative to the initial snapshot: ``inserted``, ``updated`` or ``unchanged``.
    Older and duplicate reports have no effect.
    """
    valid_df = (
        drop_null_keys(reports, DISTRICT_KEYS)
        .filter(has_valid_place_names())
        .select(
            *PLACE_COLUMNS, "reported_at", F.col("report_id").alias("source_report_id")
        )
    )
    names = F.struct(*PLACE_NAME_COLUMNS)
    initial_df = table.read(as_of=0).select("geo_code", names.alias("first_names"))
    status = (
        F.when(F.col("first_names").isNull(), "inserted")
        .when(names == F.col("first_names"), "unchanged")
        .otherwise("updated")
    )
    latest_df = get_latest_rows(valid_df, DISTRICT_KEYS, list(_SOURCE_COLUMNS)).join(
        initial_df, "geo_code", "left"
    )
    table.upsert(latest_df.withColumn("status", status))


def stream_geography(
    reports: DataFrame, archive: DataFrame, out: OutputFolder
) -> KeyedTable:
    """Update the dimension from a stream of cleaned reports, which may contain duplicates."""
    table = geography_table(out, archive)
    places_writer = reports.select(
        "report_id", "reported_at", *PLACE_COLUMNS
    ).writeStream
    writer = places_writer.foreachBatch(
        lambda batch_df, _: upsert_geography(table, batch_df)
    )
    run_available_now(writer, out, "geography", table)
    return table
