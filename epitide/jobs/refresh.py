"""Incrementally refresh a published star schema with delivered files and corrected reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from epitide import schemas
from epitide.jobs import star_schema
from epitide.jobs.export_load import ExportLoader
from epitide.operators.counts import total
from epitide.runtime import run_concurrently
from epitide.sources.outputs import ARCHIVE_SOURCE, FACT_TABLE, OutputFolder
from epitide.streaming.corrections import current_reports, merge_versions
from epitide.study import DEFAULT_STUDY, Study

EXPORT, FEED = "export", "feed"
CASES_BY_SOURCE_TABLE = "cases_by_source"

_log = logging.getLogger(__name__)


def refresh_star_schema(
    out: OutputFolder,
    export_lines: DataFrame | None = None,
    reports: DataFrame | None = None,
    corrections: DataFrame | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Ingest new deliveries and republish the star schema with all cases loaded so far.

    Cases that other jobs loaded into ``out`` are included. Ingestion is idempotent and independent
    of delivery order. The fact table's archive partition is never rewritten and only the first
    refresh reads it, so the cost of later refreshes depends only on the size of the other sources.

    Returns the refreshed fact table, with a ``source`` column for each case.

    Args:
        study: The years covered by the archive. Reports may also be from the following year.
    """
    archive = out.read_archive()
    next_season = study.next_season()
    export_loader = ExportLoader(out, study)
    reports_table = current_reports(out)

    def load_files() -> DataFrame:
        if export_lines is not None:
            export_loader.load(export_lines)
        return export_loader.cases()

    def merge_reports() -> DataFrame:
        for batch in (reports, corrections):
            if batch is not None:
                merge_versions(reports_table, batch, next_season)
        return reports_table.read().select("report_id", *schemas.FACT_SCHEMA)

    export_cases, feed_cases = run_concurrently(out.spark, load_files, merge_reports)
    out.write_fact_sources({EXPORT: export_cases, FEED: feed_cases})

    # Cache archive aggregates under the fact table's path, so overwriting it invalidates them.
    archive_cache = OutputFolder(
        out.spark, out.location(f"{FACT_TABLE}/_archive_totals")
    )
    fact = out.read_fact(columns=schemas.SOURCED_FACT_SCHEMA)
    added_cases = fact.filter(fact["source"] != ARCHIVE_SOURCE)
    archive_aggs, added_aggs = star_schema.compute_base_aggregates(
        archive
    ), star_schema.compute_base_aggregates(added_cases)
    archive_aggs = {
        name: archive_cache.write_table_once(name, agg_df)
        for name, agg_df in archive_aggs.items()
    }
    star_schema.publish_aggregates(
        {name: archive_aggs[name].union(added_aggs[name]) for name in archive_aggs},
        out,
        next_season,
    )

    counts = {
        ARCHIVE_SOURCE: archive_aggs["weeks"].agg(total()).first()[0],
        EXPORT: 0,
        FEED: 0,
    }
    counts |= dict(added_cases.groupBy("source").count().collect())
    out.write_json(CASES_BY_SOURCE_TABLE, counts)
    _log.info(
        "Cases: %(archive)d from the archive, %(export)d exported, %(feed)d reported",
        counts,
    )
    return fact
