"""Run the star schema ETL and weekly forecast stages, resuming from the last completed stage."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitide.jobs import star_schema, weekly_forecast
from epitide.operators.counts import total
from epitide.operators.dimensions import GEOGRAPHY_COLUMNS, TIME_COLUMNS
from epitide.operators.indicators import KPI_COLUMNS
from epitide.operators.summaries import SUMMARIES
from epitide.sources import files
from epitide.sources.outputs import FACT_TABLE, OutputFolder
from epitide.sources.readers import read_notifications
from epitide.study import DEFAULT_STUDY, Study

ETL, FORECAST = "etl", "forecast"

_log = logging.getLogger(__name__)


def _run_stage(
    marker_folder: OutputFolder,
    stage: str,
    fingerprint: dict[str, str],
    stage_fn: Callable[[], object],
    redo: bool = False,
) -> str:
    """Run a stage unless it already completed with the same ``fingerprint``; return the run ID."""
    marker = marker_folder.read_json(f"_{stage}_finished")
    if marker and fingerprint.items() <= marker.items() and not redo:
        _log.info("Stage %s is already finished", stage)
    else:
        stage_fn()
        marker = {**fingerprint, "run": uuid.uuid4().hex}
        marker_folder.write_json(f"_{stage}_finished", marker)
    return marker["run"]


def _fingerprint_source(
    spark: SparkSession, source: str, file_format: str | None
) -> dict[str, str]:
    """Hash the source's file listing to detect changes. Return an empty dict if it has no files."""
    if file_format == "table":
        source_files = sorted(spark.read.table(source).inputFiles())
    else:
        source_files = files.list_files(spark, source)
    return (
        {"files": hashlib.sha256(repr(source_files).encode()).hexdigest()}
        if source_files
        else {}
    )


def run_stages(
    source: str,
    out: OutputFolder,
    study: Study = DEFAULT_STUDY,
    stop_after: str = FORECAST,
    redo: bool = False,
    file_format: str | None = None,
    **csv_options: str | bool,
) -> None:
    """Run the stages that have not completed yet.

    The ETL stage reruns if the source or study differs, if the names, sizes or modification times
    of the source files have changed, or if the fact table is incomplete or was overwritten. The
    forecast stage reruns after every new ETL run.

    Args:
        source: Location of the raw notifications.
        redo: Force the ETL stage to rerun.
    """

    def run_etl() -> None:
        raw_df = read_notifications(out.spark, source, file_format, **csv_options)
        star_schema.publish_star_schema(raw_df, out, study)

    def run_forecast() -> None:
        weekly_forecast.publish_weekly_forecast(out, study)

    # The ETL completion marker is stored in the fact table's directory, so any job that
    # overwrites the table also removes the marker.
    fact_folder = OutputFolder(out.spark, out.location(FACT_TABLE))
    is_incomplete = not files.is_complete(out.spark, fact_folder.path)
    fingerprint = {"settings": f"{source} {file_format} {csv_options} {study}"}
    fingerprint |= _fingerprint_source(out.spark, source, file_format)
    etl_run_id = _run_stage(
        fact_folder, ETL, fingerprint, run_etl, redo or is_incomplete
    )
    if stop_after != ETL:
        _run_stage(out, FORECAST, {"load": etl_run_id}, run_forecast)


def audit_outputs(out: OutputFolder) -> DataFrame:
    """Read back the outputs of both stages and return the row count and case total of each."""
    outputs = [
        (ETL, "fact", out.read_fact()),
        (ETL, "dim_time", out.read_csv(star_schema.TIME_DIMENSION, TIME_COLUMNS)),
        (
            ETL,
            "dim_geography",
            out.read_csv(star_schema.GEOGRAPHY_DIMENSION, GEOGRAPHY_COLUMNS),
        ),
        (ETL, "kpis", out.read_json_row(star_schema.INDICATORS_OUTPUT, KPI_COLUMNS)),
        *((ETL, name, star_schema.read_summary(out, name)) for name in SUMMARIES),
        (
            FORECAST,
            "predictions",
            out.read_csv(
                weekly_forecast.PREDICTIONS, weekly_forecast.PREDICTION_COLUMNS
            ),
        ),
        (
            FORECAST,
            "metrics",
            out.read_json_row(weekly_forecast.METRICS_OUTPUT, {"test_year": "int"}),
        ),
    ]

    def summarize_output(stage: str, name: str, df: DataFrame) -> DataFrame:
        case_totals = (
            total(column) for column in ("cases", "actual") if column in df.columns
        )
        return df.agg(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            next(case_totals, F.lit(None).cast("long")).alias("cases"),
        )

    return reduce(DataFrame.union, (summarize_output(*output) for output in outputs))
