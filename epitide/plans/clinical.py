"""Plans for diabetes check-ups: risk scoring, triage and patient profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitide.jobs.clinical import RISK_MODEL_NAME, publish_profiles, publish_risk_model
from epitide.models.clinical import MEASURE_COLUMNS, fit_risk_model
from epitide.models.training import has_model, load_model, save_model
from epitide.plans.folders import outputs, open_incremental_output, stream, table
from epitide.streaming.triage import triage_visits
from epitide.study import DEFAULT_STUDY, Study


def clinical_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train and save a random forest for complication risk, then score recent visits."""
    visits = table(spark, data_dir, "clinic_visits")
    return publish_risk_model(visits, outputs(spark, output_dir), study).drop(
        "priority"
    )


def stream_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Prioritize streaming visits with the saved risk model, training one first if none exists."""
    out = open_incremental_output(spark, output_dir, study)
    if not has_model(out, RISK_MODEL_NAME):
        save_model(
            out,
            RISK_MODEL_NAME,
            fit_risk_model(table(spark, data_dir, "clinic_visits"), study),
        )
    visits = stream(spark, data_dir, "clinic_visits")
    return triage_visits(visits, load_model(out, RISK_MODEL_NAME), out, study)


def clinical_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group patients into three clinical profiles based on their latest complete check-up."""
    visits = table(spark, data_dir, "clinic_visits")
    return publish_profiles(visits, outputs(spark, output_dir)).drop(*MEASURE_COLUMNS)
