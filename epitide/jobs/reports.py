"""Run the weekly forecast, the monthly study and the decision report on the same cases."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.jobs import decision_report, monthly_study, weekly_forecast
from epitide.operators.counts import materialize_aggregate
from epitide.runtime import run_concurrently
from epitide.sources.outputs import OutputFolder
from epitide.sources.readers import read_exact_csv
from epitide.study import DEFAULT_STUDY, Study

_OVERVIEW_COLUMNS = {
    "entry": "int",
    "label": "string",
    "cases": "bigint",
    "figure": "double",
    "forecast": "bigint",
}

# Output name -> (file name, source column for each overview column).
_OVERVIEW_TABLES = {
    "weekly": (
        weekly_forecast.PREDICTIONS,
        ("week", None, "actual", None, "predicted"),
    ),
    "monthly": (
        monthly_study.PREDICTIONS_TABLE,
        ("month", None, "actual", "persistence", "boosted_climate"),
    ),
    "channel": (
        decision_report.ENDEMIC_CHANNEL_TABLE,
        ("week", "zone", "current_cases", "p75", None),
    ),
    "ranking": (
        decision_report.RISK_RANKING_TABLE,
        ("risk_rank", "region", "current_cases", "score", None),
    ),
    "projection": (
        decision_report.PROJECTION_TABLE,
        ("year_month", None, None, None, "projected"),
    ),
}


def publish_reports(
    fact: DataFrame,
    out: OutputFolder,
    study: Study = DEFAULT_STUDY,
    climate_study: Study | None = None,
) -> None:
    """Retrain all models and publish the outputs of all three jobs from a single scan of the cases.

    Args:
        out: Output folder, which must already contain the climate panel.
        climate_study: Years for the monthly study, if the climate data ends before the case data.
    """
    counts = materialize_aggregate(
        fact, "region", "year", "week", "age_band", severity=True
    )
    run_concurrently(
        out.spark,
        partial(weekly_forecast.publish_weekly_forecast, out, study, fact=counts),
        partial(
            monthly_study.publish_monthly_study, out, climate_study or study, counts
        ),
        partial(decision_report.publish_decision_report, out, study, counts),
    )


def read_overview(out: OutputFolder) -> DataFrame:
    """Read and union the key metrics of the five published tables, tagged by ``output_name``."""

    def read_with_overview_schema(name: str) -> DataFrame:
        file_name, source_cols = _OVERVIEW_TABLES[name]
        column_mapping = [*zip(source_cols, _OVERVIEW_COLUMNS.items(), strict=True)]
        source_schema = {
            source_col: dtype for source_col, (_, dtype) in column_mapping if source_col
        }
        return read_exact_csv(
            out.spark, out.location(f"{file_name}.csv"), source_schema
        ).select(
            F.lit(name).alias("output_name"),
            *(
                (F.col(source_col) if source_col else F.lit(None).cast(dtype)).alias(
                    target_col
                )
                for source_col, (target_col, dtype) in column_mapping
            ),
        )

    return reduce(DataFrame.union, map(read_with_overview_schema, _OVERVIEW_TABLES))
