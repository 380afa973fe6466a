"""Apply amendments and withdrawals to case reports and incrementally update their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide import schemas
from epitide.operators.counts import case_counts
from epitide.operators.revisions import VERSION_COLUMNS, build_report_versions
from epitide.runtime import materialize
from epitide.sources.batches import KeyedTable, RangePartitioning
from epitide.sources.outputs import IncompleteOutputError, OutputFolder
from epitide.streaming.ingest import IDS_PER_PARTITION
from epitide.streaming.progress import run_available_now, get_table_id
from epitide.study import Study

_SUMMARY_KEY = {"geo_code": "string", "year": "int", "week": "int"}
_MEASURE_SOURCE_COLUMNS = {
    "cases": "cases",
    "severe_cases": "is_severe",
    "feed_cases": "cases",
}
_SUMMARY_MEASURES = dict.fromkeys(_MEASURE_SOURCE_COLUMNS, "bigint")


def current_reports(out: OutputFolder) -> KeyedTable:
    """Return the table holding the latest version of each valid, non-withdrawn report."""
    columns = {"report_id": "bigint", **VERSION_COLUMNS, **schemas.FACT_SCHEMA}
    path = out.location("current_reports")
    partitioning = RangePartitioning("report_id", IDS_PER_PARTITION)
    return KeyedTable(
        out.spark,
        path,
        columns,
        ["report_id"],
        list(VERSION_COLUMNS),
        ranges=partitioning,
    )


def merge_versions(table: KeyedTable, batch_df: DataFrame, season: Study) -> None:
    """Upsert a batch of initial reports or corrections.

    Conflicts are resolved by version, so batches can be replayed or arrive out of order.
    """
    latest_versions = table.latest_of(build_report_versions(batch_df, season))
    table.upsert(latest_versions, delete_when=F.col("gone"))


def stream_corrections(
    feed: DataFrame, corrections: DataFrame, out: OutputFolder, season: Study
) -> KeyedTable:
    """Update the current reports table from the report and correction streams."""
    table = current_reports(out)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_versions(table, batch_df, season)

    run_available_now(
        feed.writeStream.foreachBatch(merge_batch), out, "first_reports", table
    )
    run_available_now(
        corrections.writeStream.foreachBatch(merge_batch), out, "corrections", table
    )
    return table


def district_week_summary_table(out: OutputFolder, archive: DataFrame) -> KeyedTable:
    """Return the table of cases per district and week. The archive is only read to initialize it."""
    path = out.location("district_weeks")
    columns = {**_SUMMARY_KEY, **_SUMMARY_MEASURES}
    table = KeyedTable(
        out.spark, path, columns, list(_SUMMARY_KEY), ranges=RangePartitioning("year")
    )
    counts = case_counts(archive, *_SUMMARY_KEY)
    table.replace(0, counts.withColumn("feed_cases", F.lit(0).cast("long")))
    return table


def _signed_measures(reports: DataFrame, sign: int) -> DataFrame:
    signed_columns = (
        (F.col(_MEASURE_SOURCE_COLUMNS[name]) * sign).alias(name)
        for name in _SUMMARY_MEASURES
    )
    return reports.select(*_SUMMARY_KEY, *signed_columns)


def _sum_measures(df: DataFrame) -> DataFrame:
    return df.groupBy(*_SUMMARY_KEY).agg(
        *(F.sum(m).alias(m) for m in _SUMMARY_MEASURES)
    )


def refresh_summary(summary: KeyedTable, reports: KeyedTable) -> None:
    """Incrementally apply the unprocessed batches of ``reports`` to the summary.

    For each changed report, the before image is subtracted from its group and the after image is
    added to its group. Summary batch ``n + 1`` corresponds to reports batch ``n``, so no batch is
    counted twice, even if a run is interrupted.
    """
    metadata_folder = OutputFolder(summary.spark, summary.path)
    source_metadata = {"id": get_table_id(reports)}
    if summary.last_batch_id() == 0:
        metadata_folder.write_json("_follows", source_metadata)
    elif metadata_folder.read_json("_follows") != source_metadata:
        raise IncompleteOutputError(
            f"{summary.path} counts reports that are lost; start it anew"
        )
    for batch_id in reports.changes.batch_ids(after=summary.last_batch_id() - 1):
        before, after = reports.transitions(
            batch_id, [*_SUMMARY_KEY, *_MEASURE_SOURCE_COLUMNS.values()]
        )
        deltas = materialize(
            _sum_measures(
                _signed_measures(before, -1).union(_signed_measures(after, 1))
            )
        )
        updated_totals = _sum_measures(
            summary.read(only=deltas.select(*_SUMMARY_KEY)).union(deltas)
        )
        summary.merge(batch_id + 1, updated_totals, delete_when=F.col("cases") == 0)
