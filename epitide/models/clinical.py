"""Complication risk scoring and clinical profile clustering for diabetes patients."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.functions.labels import bucketize
from epitide.functions.parsing import finite_or_null
from epitide.models import SEED
from epitide.models.clustering import cluster_points
from epitide.models.training import fit_pipeline
from epitide.operators.relational import get_latest_rows
from epitide.runtime import materialize
from epitide.study import DEFAULT_STUDY, Study

MEASURE_COLUMNS = ("age", "bmi", "glucose", "hba1c", "systolic", "creatinine")
OUTCOME_COLUMN = "adverse_outcome"
NUM_PROFILES = 3

# Minimum risk score for each triage priority.
PRIORITY_THRESHOLDS = (("high", 0.5), ("medium", 0.2))
LOWEST_PRIORITY = "low"

# Valid measures are never negative, so a single tree split can isolate missing values.
_MISSING_VALUE_SENTINEL = -1.0

# Declaring both classes lets the forest train even if the training set contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _is_recent(study: Study) -> Column:
    """Return a pushdown-friendly predicate for visits in the study's last year or later."""
    return F.col("seen_at") >= f"{study.last_year}-01-01"


def _is_labelled() -> Column:
    return F.col(OUTCOME_COLUMN).isin(0, 1)


def _clean_measures(visits_df: DataFrame) -> DataFrame:
    return visits_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in MEASURE_COLUMNS}
    )


def _prepare_model_inputs(visits_df: DataFrame) -> DataFrame:
    return _clean_measures(visits_df).fillna(_MISSING_VALUE_SENTINEL, MEASURE_COLUMNS)


def fit_risk_model(
    visits_df: DataFrame,
    study: Study = DEFAULT_STUDY,
    num_trees: int = 24,
    max_depth: int = 6,
    num_partitions: int | None = None,
) -> PipelineModel | None:
    """Fit a random forest outcome classifier on labelled visits before the study's last year."""
    train_df = _prepare_model_inputs(
        visits_df.filter(~_is_recent(study) & _is_labelled())
    ).select(
        "visit_id",
        *MEASURE_COLUMNS,
        F.col(OUTCOME_COLUMN)
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    stages = [
        VectorAssembler(inputCols=list(MEASURE_COLUMNS), outputCol="features"),
        RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=10, seed=SEED
        ),
    ]
    return fit_pipeline(Pipeline(stages=stages), train_df, ["visit_id"], num_partitions)


def score_visits(
    model: PipelineModel | None, visits_df: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the ``risk`` and triage ``priority`` of each recent visit. Supports streaming."""
    recent_df = _prepare_model_inputs(visits_df.filter(_is_recent(study)))
    if model is None:
        scored_df = recent_df.withColumn("risk", F.lit(None).cast("double"))
    else:
        scored_df = model.transform(recent_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    priority = bucketize(F.col("risk"), PRIORITY_THRESHOLDS, LOWEST_PRIORITY)
    return scored_df.select(
        "visit_id", "patient_id", OUTCOME_COLUMN, "risk", priority.alias("priority")
    )


def evaluate_risk_scores(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute discrimination (ROC AUC) and calibration metrics over the labelled visits."""
    labelled_df = scored_df.filter(_is_labelled() & F.col("risk").isNotNull())
    metrics = labelled_df.agg(
        F.count("*").alias("labelled_visits"),
        F.avg(OUTCOME_COLUMN).alias("outcome_share"),
        F.avg("risk").alias("mean_risk"),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol=OUTCOME_COLUMN, numBins=0
    )
    has_both_outcomes = metrics.outcome_share not in (None, 0, 1)
    auc = evaluator.evaluate(labelled_df) if has_both_outcomes else None
    return {**metrics.asDict(), "area_under_roc": auc}


def cluster_patients(
    visits_df: DataFrame, num_profiles: int = NUM_PROFILES
) -> DataFrame:
    """Cluster patients by their latest complete visit, adding ``profile`` and ``distance``.

    Measures are standardised first, so that their units do not affect the distance to a centroid.
    """
    complete_df = (
        _clean_measures(visits_df)
        .select("patient_id", "visit_id", "seen_at", *MEASURE_COLUMNS)
        .dropna()
    )
    latest_df = materialize(
        get_latest_rows(complete_df, ["patient_id"], ["seen_at", "visit_id"])
    )
    stats = latest_df.agg(
        *(
            F.struct(F.avg(name), finite_or_null(F.stddev_samp(name))).alias(name)
            for name in MEASURE_COLUMNS
        )
    ).first()
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(MEASURE_COLUMNS, stats, strict=True)
    )
    points_df = latest_df.withColumn("point", F.array(*z_scores))
    return cluster_points(points_df, "patient_id", "point", num_profiles).select(
        "patient_id",
        "visit_id",
        F.col("cluster").alias("profile"),
        "distance",
        *MEASURE_COLUMNS,
    )


def compute_profile_means(patients_df: DataFrame) -> DataFrame:
    """Return each profile's patient count and mean measures, in their original units."""
    means = (F.avg(name).alias(name) for name in MEASURE_COLUMNS)
    return patients_df.groupBy("profile").agg(F.count("*").alias("patients"), *means)
