"""Streaming aggregates for the weekly bulletin, computed from cleaned reports.

Late reports must still be counted, so none of these streams uses a watermark. State stays small
regardless: one row per week of the study, or per region and week.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from epitide.operators.channel import QUARTILES, channel_zones, classify_zone
from epitide.operators.counts import NATIONAL_KEYS, case_counts, aggregate_fact
from epitide.operators.delays import reporting_delays
from epitide.operators.risk import RANKING_COLUMNS, rank_regions
from epitide.runtime import materialize
from epitide.sources.batches import KeyedTable
from epitide.sources.outputs import OutputFolder
from epitide.streaming.ingest import ingest_deduplicated
from epitide.streaming.progress import run_available_now
from epitide.study import DEFAULT_STUDY, Study

NUM_STATE_PARTITIONS = 2

WEEKLY_ZONES_TABLE = "weekly_zones"
REPORTING_DELAYS_TABLE = "reporting_delays"
RISK_RANKING_TABLE = "risk_ranking"


def _read_deduplicated_stream(source_table: KeyedTable) -> DataFrame:
    """Read the deduplicated reports table as a stream.

    Spark keeps one state store per shuffle partition and commits them all on every micro-batch.
    A typical cluster setting would create thousands of stores for a few hundred groups, so the
    stream runs in its own session with fewer shuffle partitions.
    """
    session = source_table.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_STATE_PARTITIONS)
    return replace(source_table, spark=session).read_inserts()


def _foreach_batch_writer(
    agg_df: DataFrame, output_mode: str, write_fn: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch of a streaming aggregate to ``write_fn``.

    The batch is materialized first, because Spark only commits aggregation state for a batch that
    is evaluated fully and once. Its rows are cumulative totals, so writing them is idempotent.
    """
    writer = agg_df.writeStream.outputMode(output_mode)
    return writer.foreachBatch(lambda batch_df, _: write_fn(materialize(batch_df)))


def _upsert_aggregate(
    agg_df: DataFrame,
    source_table: KeyedTable,
    out: OutputFolder,
    name: str,
    key_columns: list[str],
) -> KeyedTable:
    """Upsert the changed groups of a streaming aggregate into the table ``name``."""
    table = KeyedTable(out.spark, out.location(name), dict(agg_df.dtypes), key_columns)
    run_available_now(
        _foreach_batch_writer(agg_df, "update", table.upsert),
        out,
        name,
        source_table,
        table,
    )
    return table


def stream_weekly_zones(
    reports: DataFrame,
    archive: DataFrame,
    out: OutputFolder,
    study: Study = DEFAULT_STUDY,
) -> KeyedTable:
    """Update the new season's national weekly counts and their zones in the archive's endemic channel."""
    quartiles = channel_zones(archive, NATIONAL_KEYS, study).select("week", *QUARTILES)
    channel = out.write_table_once("archive_channel", quartiles)
    reports_table = ingest_deduplicated(reports, out)
    season_reports = _read_deduplicated_stream(reports_table).filter(
        F.col("year") == study.last_year + 1
    )
    weekly_counts = case_counts(season_reports, "year", "week")
    zones = weekly_counts.join(F.broadcast(channel), "week", "left").select(
        *weekly_counts.columns, *QUARTILES, classify_zone(F.col("cases")).alias("zone")
    )
    return _upsert_aggregate(
        zones, reports_table, out, WEEKLY_ZONES_TABLE, ["year", "week"]
    )


def stream_reporting_delays(reports: DataFrame, out: OutputFolder) -> KeyedTable:
    """Update the counts of on-time and late reports per region and week."""
    reports_table = ingest_deduplicated(reports, out)
    key_columns = ["region", "year", "week"]
    return _upsert_aggregate(
        reporting_delays(_read_deduplicated_stream(reports_table)),
        reports_table,
        out,
        REPORTING_DELAYS_TABLE,
        key_columns,
    )


def follow_risk_ranking(
    reports: DataFrame,
    archive: DataFrame,
    out: OutputFolder,
    study: Study = DEFAULT_STUDY,
) -> KeyedTable:
    """Update the new season's regional risk ranking from the archive and the streamed reports.

    Scores are min-max scaled, so a single report can change all of them. Each micro-batch
    therefore overwrites the whole ranking.
    """
    table = KeyedTable(
        out.spark, out.location(RISK_RANKING_TABLE), RANKING_COLUMNS, ["region"]
    )
    archive_totals = aggregate_fact(archive, "region", "year", severity=True)
    history = out.write_table_once("archive_region_years", archive_totals)
    season = study.next_season()

    def write_ranking(batch_df: DataFrame) -> None:
        ranking = rank_regions(batch_df.unionByName(history), season)
        table.replace(table.last_batch_id() + 1, ranking)

    reports_table = ingest_deduplicated(reports, out)
    totals = aggregate_fact(
        _read_deduplicated_stream(reports_table), "region", "year", severity=True
    )
    run_available_now(
        _foreach_batch_writer(totals, "complete", write_ranking),
        out,
        RISK_RANKING_TABLE,
        reports_table,
        table,
    )
    if table.last_batch_id() < 0:
        table.replace(0, rank_regions(history, season))
    return table
