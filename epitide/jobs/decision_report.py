"""Publish the decision report: endemic channel, risk ranking and projection."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.models.projection import project_by_arima, summarize_projection
from epitide.operators.channel import EPIDEMIC, channel_zones, count_weeks_in_zone
from epitide.operators.counts import NATIONAL_KEYS, materialize_aggregate, filter_years
from epitide.operators.indicators import case_share
from epitide.operators.risk import rank_regions
from epitide.operators.seasons import find_peak_season
from epitide.runtime import run_concurrently
from epitide.sources.outputs import OutputFolder, collect_single_record, collect_records
from epitide.study import DEFAULT_STUDY, Study

ENDEMIC_CHANNEL_TABLE = "endemic_channel"
RISK_RANKING_TABLE = "region_risk_ranking"
PROJECTION_TABLE = "national_projection"
REPORT_OUTPUT = "decision_report"

NUM_PRIORITY_REGIONS = 3
YOUNG_ADULT_BANDS = ("18-29", "30-44")

HEADLINE_COLUMNS = {
    "epidemic_weeks": "int",
    "top_regions": "array<string>",
    "age_18_44_pct": "double",
    "season_start": "int",
    "season_end": "int",
    "projected_total": "bigint",
    "projected_peak_month": "int",
    "projected_peak_cases": "bigint",
}


def publish_decision_report(
    out: OutputFolder, study: Study = DEFAULT_STUDY, fact: DataFrame | None = None
) -> DataFrame:
    """Publish the report from a single scan of the cases, and return its headline metrics.

    Metrics that summarise a table are computed from the written file, so the two always match.

    Args:
        fact: Case records. Defaults to the fact table in ``out``.
    """
    cases = filter_years(out.read_fact() if fact is None else fact, study.years)
    fact = materialize_aggregate(
        cases, "region", "year", "week", "age_band", severity=True
    )

    def publish_channel() -> dict[str, Any]:
        table = out.write_csv(
            ENDEMIC_CHANNEL_TABLE, channel_zones(fact, NATIONAL_KEYS, study), ["week"]
        )
        epidemic_weeks = collect_single_record(
            table.agg(count_weeks_in_zone(EPIDEMIC).alias("epidemic_weeks"))
        )
        return {
            **epidemic_weeks,
            ENDEMIC_CHANNEL_TABLE: collect_records(table, ["week"]),
        }

    def publish_ranking() -> dict[str, Any]:
        table = out.write_csv(
            RISK_RANKING_TABLE, rank_regions(fact, study), ["risk_rank"]
        )
        ranked = table.orderBy("risk_rank")
        top_regions = [row.region for row in ranked.take(NUM_PRIORITY_REGIONS)]
        return {"top_regions": top_regions, RISK_RANKING_TABLE: ranked}

    def publish_projection() -> dict[str, Any]:
        table = out.write_csv(
            PROJECTION_TABLE,
            project_by_arima(fact, NATIONAL_KEYS, study),
            ["year_month"],
        )
        return {
            **collect_single_record(summarize_projection(table)),
            PROJECTION_TABLE: collect_records(table, ["year_month"]),
        }

    is_young_adult = F.col("age_band").isin(*YOUNG_ADULT_BANDS)
    sections = run_concurrently(
        out.spark,
        lambda: collect_single_record(
            case_share(fact, is_young_adult, "age_18_44_pct")
        ),
        lambda: collect_single_record(
            find_peak_season(fact).select("season_start", "season_end")
        ),
        publish_channel,
        publish_ranking,
        publish_projection,
    )
    report = {"year": study.last_year, "baseline_years": study.baseline_years()}
    for section in sections:
        report |= section
    out.write_json(REPORT_OUTPUT, report)
    return out.read_json_row(REPORT_OUTPUT, HEADLINE_COLUMNS)
