"""Score incoming clinic visits with the saved risk model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from epitide.models.clinical import OUTCOME_COLUMN, score_visits
from epitide.sources.outputs import OutputFolder
from epitide.streaming.ingest import create_deduplicated_table, ingest_deduplicated
from epitide.study import DEFAULT_STUDY, Study

TRIAGE_TABLE = "triage"
PENDING_TABLE = "pending_visits"


def triage_visits(
    visits: DataFrame,
    model: PipelineModel | None,
    out: OutputFolder,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Append each recent visit with its risk and priority, and return the stored table.

    Without a model, visits are staged in a pending table and returned without a risk score. The
    first run with a model backfills them, even if their source files have since been deleted.
    """

    def score(df: DataFrame) -> DataFrame:
        return score_visits(model, df, study).drop(OUTCOME_COLUMN)

    if model is None:
        return score(ingest_deduplicated(visits, out, PENDING_TABLE, "visit_id").read())
    scored_visits = score(visits)
    pending_table = create_deduplicated_table(visits, out, PENDING_TABLE, "visit_id")
    triage_table = create_deduplicated_table(
        scored_visits, out, TRIAGE_TABLE, "visit_id"
    )
    if triage_table.last_batch_id() < 0 <= pending_table.last_batch_id():
        triage_table.insert_new(score(pending_table.read()))
    return ingest_deduplicated(scored_visits, out, TRIAGE_TABLE, "visit_id").read()
