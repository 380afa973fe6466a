"""Run and publish the full monthly study: holdout, backtest and regional models."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.jobs.climate_load import read_climate_panel
from epitide.models import ensembles, monthly
from epitide.operators.counts import NATIONAL_KEYS, materialize_aggregate, filter_years
from epitide.operators.features import national_monthly_inputs, with_month_split
from epitide.operators.leaders import region_weights
from epitide.operators.scoring import SCORE_DIGITS
from epitide.runtime import materialize, run_concurrently
from epitide.sources.outputs import OutputFolder, collect_records
from epitide.study import DEFAULT_STUDY, Study

FEATURES_TABLE = "monthly_features"
PREDICTIONS_TABLE = "monthly_predictions"
METRICS_OUTPUT = "monthly_metrics"


def publish_features(features: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the national model features to a single CSV file, sorted by month."""
    return out.write_csv(FEATURES_TABLE, features, ["year_month"])


def publish_predictions(
    features: DataFrame, tree_forecasts: DataFrame, out: OutputFolder
) -> DataFrame:
    """Write the dashboard forecasts to a single CSV file, sorted by month."""
    table = monthly.build_prediction_table(features, tree_forecasts)
    return out.write_csv(PREDICTIONS_TABLE, table, ["month"])


def _collect_scores_by(forecasts: DataFrame, group_col: str) -> list[dict[str, Any]]:
    return collect_records(
        forecasts.select(group_col, *SCORE_DIGITS).distinct(), [group_col]
    )


def publish_monthly_study(
    out: OutputFolder, study: Study = DEFAULT_STUDY, fact: DataFrame | None = None
) -> DataFrame:
    """Run the monthly study using the climate panel in ``out``, and return the model comparison.

    Args:
        fact: Case records. Defaults to the fact table in ``out``.
    """
    panel = read_climate_panel(out)
    cases = filter_years(out.read_fact() if fact is None else fact, study.years)
    fact = materialize_aggregate(cases, "region", "year", "week")
    features = publish_features(national_monthly_inputs(fact, panel, study), out)
    features = with_month_split(features, study)

    def run_holdout() -> tuple[DataFrame, list[dict[str, Any]]]:
        fits = materialize(
            ensembles.fit_holdout(features, NATIONAL_KEYS, monthly.TREE_MODELS)
        )
        forecasts = ensembles.explode_predictions(fits, NATIONAL_KEYS)
        climate_forest = fits.filter(F.col("model") == monthly.FOREST_CLIMATE.name)
        importances_df = ensembles.importances(
            climate_forest, NATIONAL_KEYS, monthly.IMPORTANCE_DIGITS
        )
        comparison, importances, _ = run_concurrently(
            out.spark,
            lambda: materialize(monthly.compare_models(features, forecasts)),
            lambda: collect_records(
                importances_df.drop("model"), [F.desc("importance"), "feature"]
            ),
            lambda: publish_predictions(features, forecasts, out),
        )
        return comparison, importances

    (comparison, importances), backtest_scores, regional_scores, climate_regions = (
        run_concurrently(
            out.spark,
            run_holdout,
            lambda: _collect_scores_by(
                monthly.backtest_forests(features, study), "model"
            ),
            lambda: _collect_scores_by(
                monthly.forecast_top_regions(fact, panel, study), "region"
            ),
            lambda: collect_records(
                region_weights(fact, study.leading_regions), ["region_rank"]
            ),
        )
    )
    metrics = {
        "train_years": [study.first_year, study.last_year - 1],
        "test_year": study.last_year,
        "backtest_years": [study.backtest_start, study.last_year],
        "comparison": collect_records(comparison, ["model"]),
        "walk_forward": backtest_scores,
        "by_region": regional_scores,
        "climate_forest_importances": importances,
        "climate_regions": climate_regions,
    }
    out.write_json(METRICS_OUTPUT, metrics)
    return comparison
