"""Train, evaluate and publish the national weekly forecast, and run inference on a new season."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from epitide.models import weekly
from epitide.models.forest import RandomForestConfig, forecast_test_rows
from epitide.models.training import load_model, save_model
from epitide.models.weekly import WEEK_KEYS, WEEKLY_FOREST
from epitide.operators.counts import NATIONAL_KEYS, filter_years, weekly_counts
from epitide.operators.features import weekly_inputs
from epitide.operators.scoring import SCORE_DIGITS, scores, with_scores
from epitide.runtime import materialize, run_concurrently
from epitide.sources.outputs import OutputFolder, collect_single_record, collect_records
from epitide.study import DEFAULT_STUDY, Study

PREDICTIONS = "weekly_predictions"
PREDICTION_COLUMNS = {
    "year": "int",
    "week": "int",
    "actual": "bigint",
    "predicted": "bigint",
}
METRICS_OUTPUT = "weekly_metrics"
MODEL_NAME = "weekly_model"
SEASON_PREDICTIONS_TABLE = "season_predictions"


def build_national_features(fact: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build the national weekly features, materialized because training makes multiple passes."""
    return materialize(weekly_inputs(weekly_counts(fact), NATIONAL_KEYS, study))


def publish_weekly_forecast(
    out: OutputFolder,
    study: Study = DEFAULT_STUDY,
    forest: RandomForestConfig = WEEKLY_FOREST,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the random forest on the study's last year and on a random holdout of weeks.

    Returns the published predictions with their evaluation metrics.

    Args:
        fact: Case data. Defaults to the fact table in ``out``.
    """
    cases = filter_years(out.read_fact() if fact is None else fact, study.years)
    features = build_national_features(cases, study)

    def predict_out_of_time() -> tuple[PipelineModel | None, DataFrame]:
        model = forest.fit(features)
        return model, materialize(forecast_test_rows(model, features))

    (model, forecasts), holdout_metrics = run_concurrently(
        out.spark,
        predict_out_of_time,
        lambda: collect_single_record(
            weekly.predict_random_holdout(features, forest).agg(*scores(rounded=True))
        ),
    )
    out.write_csv(
        PREDICTIONS,
        forecasts.select(*WEEK_KEYS, "actual", weekly.rounded_prediction()),
        WEEK_KEYS,
    )
    test_metrics_df = weekly.score_with_baselines(forecasts)
    metrics_report = {
        "model": asdict(forest),
        "train_years": [study.first_year, study.last_year - 1],
        "test_year": study.last_year,
        **{
            row.pop("model"): row for row in collect_records(test_metrics_df, ["model"])
        },
        "random_holdout": {"test_share": weekly.HOLDOUT_SHARE, **holdout_metrics},
        "importances": forest.importances(model, weekly.IMPORTANCE_DIGITS),
    }
    out.write_json(METRICS_OUTPUT, metrics_report)
    scored_df = with_scores(forecasts, NATIONAL_KEYS)
    return scored_df.select(
        *WEEK_KEYS, "actual", weekly.rounded_prediction(), *SCORE_DIGITS
    )


def publish_weekly_model(
    fact: DataFrame,
    out: OutputFolder,
    study: Study = DEFAULT_STUDY,
    forest: RandomForestConfig = WEEKLY_FOREST,
) -> None:
    """Train the random forest on all study years except the last, and save the model."""
    save_model(out, MODEL_NAME, forest.fit(build_national_features(fact, study)))


def publish_season_forecast(
    fact: DataFrame, out: OutputFolder, season: Study
) -> DataFrame:
    """Predict each reported week of the season's last year using the saved model.

    Args:
        fact: Historical case data combined with newly arrived reports.
    """
    features = weekly_inputs(weekly_counts(fact), NATIONAL_KEYS, season)
    forecasts = forecast_test_rows(load_model(out, MODEL_NAME), features)
    output_df = forecasts.select(
        *WEEK_KEYS, "actual", "lag1", "lag52", weekly.rounded_prediction()
    )
    return out.write_csv(SEASON_PREDICTIONS_TABLE, output_df, WEEK_KEYS)
