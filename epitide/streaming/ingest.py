"""Clean incoming case reports and store each one exactly once.

A duplicate can arrive arbitrarily late, so no watermark could bound the state of a streaming
``dropDuplicates``, which would also shuffle all duplicates of a report to one task. Instead,
duplicates are combined before the shuffle, and the target table itself tracks the ids already
seen. It is range-partitioned by id, so a batch only scans the partitions its ids fall into. All
streams in an output folder share this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from epitide.operators.cleaning import build_fact, rejected_rows
from epitide.runtime import run_concurrently
from epitide.sources.batches import KeyedTable, RangePartitioning
from epitide.sources.outputs import OutputFolder
from epitide.streaming.progress import run_available_now
from epitide.study import Study

REPORTS_TABLE = "reports"
QUARANTINED_REPORTS_TABLE = "quarantined_reports"
IDS_PER_PARTITION = 2**22


def clean_reports(feed: DataFrame, season: Study) -> DataFrame:
    """Return valid reports as fact rows with their id and report time, without deduplicating.

    Args:
        season: The study that includes the year of the incoming reports.
    """
    return build_fact(feed, season, carry=["report_id", "reported_at"])


def create_deduplicated_table(
    df: DataFrame, out: OutputFolder, name: str, key_column: str
) -> KeyedTable:
    """Return the insert-only table ``name``, with the schema of ``df`` and one row per key."""
    path = out.location(name)
    partitioning = RangePartitioning(key_column, IDS_PER_PARTITION)
    return KeyedTable(
        out.spark,
        path,
        dict(df.dtypes),
        [key_column],
        ranges=partitioning,
        insert_only=True,
    )


def ingest_deduplicated(
    stream_df: DataFrame,
    out: OutputFolder,
    name: str = REPORTS_TABLE,
    key_column: str = "report_id",
) -> KeyedTable:
    """Ingest a stream into the table ``name``, deduplicating on ``key_column``."""
    table = create_deduplicated_table(stream_df, out, name, key_column)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: table.insert_new(batch_df)
    )
    run_available_now(writer, out, name, table)
    return table


def ingest_reports(
    feed: DataFrame, out: OutputFolder, season: Study
) -> list[KeyedTable]:
    """Ingest valid reports and quarantine invalid ones in raw form with a ``reason``.

    Returns the reports table and the quarantine table.
    """
    return run_concurrently(
        out.spark,
        lambda: ingest_deduplicated(clean_reports(feed, season), out),
        lambda: ingest_deduplicated(
            rejected_rows(feed, season), out, QUARANTINED_REPORTS_TABLE
        ),
    )
