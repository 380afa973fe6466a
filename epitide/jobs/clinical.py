"""Publish the clinical risk model and the patient profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epitide.models import clinical
from epitide.models.training import save_model
from epitide.runtime import run_concurrently
from epitide.sources.outputs import OutputFolder
from epitide.study import DEFAULT_STUDY, Study

RISK_MODEL_NAME = "risk_model"
VISIT_RISKS_TABLE = "visit_risks"
RISK_METRICS_OUTPUT = "risk_metrics"
PATIENT_PROFILES_TABLE = "patient_profiles"
PROFILE_MEANS_TABLE = "profile_means"


def publish_risk_model(
    visits: DataFrame, out: OutputFolder, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train and save the model, and write risk scores and evaluation metrics for recent visits."""
    model = clinical.fit_risk_model(visits, study)

    def score_and_evaluate() -> DataFrame:
        risk_scores = out.write_table(
            VISIT_RISKS_TABLE, clinical.score_visits(model, visits, study)
        )
        out.write_json(RISK_METRICS_OUTPUT, clinical.evaluate_risk_scores(risk_scores))
        return risk_scores

    risk_scores, _ = run_concurrently(
        out.spark, score_and_evaluate, lambda: save_model(out, RISK_MODEL_NAME, model)
    )
    return risk_scores


def publish_profiles(visits: DataFrame, out: OutputFolder) -> DataFrame:
    """Cluster patients into profiles, and write the assignments and per-profile means."""
    patients = out.write_table(
        PATIENT_PROFILES_TABLE, clinical.cluster_patients(visits)
    )
    out.write_csv(
        PROFILE_MEANS_TABLE, clinical.compute_profile_means(patients), ["profile"]
    )
    return patients
