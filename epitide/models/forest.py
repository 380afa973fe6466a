"""MLlib random forests that forecast case counts one step ahead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.models import SEED
from epitide.models.training import fit_pipeline
from epitide.operators.features import is_test, is_train


@dataclass(frozen=True)
class RandomForestConfig:
    """Configuration for a random forest regressor fitted to ``ln(1 + cases)``.

    The log transform keeps epidemic peaks from dominating the loss.

    Attributes:
        inputs_per_split: Fraction of features considered per split (``featureSubsetStrategy``).
        bins: Maximum number of bins used to discretise each feature (``maxBins``).
        partitions: Number of training partitions. Defaults to one per core, or more for large
            inputs.
    """

    name: str
    inputs: tuple[str, ...]
    trees: int
    depth: int
    inputs_per_split: str = "onethird"
    bins: int = 32
    partitions: int | None = None
    seed: int = SEED

    def _pipeline(self, min_cases: int, max_cases: int) -> Pipeline:
        assembler = VectorAssembler(inputCols=list(self.inputs), outputCol="features")
        regressor = RandomForestRegressor(
            labelCol="target",
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=self.inputs_per_split,
            maxBins=self.bins,
            seed=self.seed,
        )
        # A tree whose bootstrap sample is empty predicts 0, which could pull the mean out of range.
        clipped_expr = f"least(greatest(expm1(prediction), {min_cases}), {max_cases})"
        inverse_transform = SQLTransformer(
            statement=f"SELECT *, {clipped_expr} AS predicted FROM __THIS__"
        )
        return Pipeline(stages=[assembler, regressor, inverse_transform])

    def fit(self, df: DataFrame) -> PipelineModel | None:
        """Fit on all rows whose ``split`` is ``train``. Return None if there are none."""
        train_df = df.filter(is_train())
        case_range = train_df.agg(F.min("cases"), F.max("cases")).first()
        if None in case_range:
            return None
        labelled_df = train_df.withColumn("target", F.log1p("cases"))
        pipeline = self._pipeline(*case_range)
        return fit_pipeline(pipeline, labelled_df, train_df.columns, self.partitions)

    def importances(self, model: PipelineModel | None, digits: int) -> dict[str, float]:
        """Return a fitted forest's feature importances, as shares of squared error reduction."""
        if model is None:
            return {}
        _, regressor, _ = model.stages
        feature_importances = (
            regressor.featureImportances.toArray().round(digits).tolist()
        )
        return dict(zip(self.inputs, feature_importances, strict=True))


def predict_cases(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``actual`` and ``predicted`` case columns. Predictions are null if ``model`` is None."""
    df = df.withColumn("actual", F.col("cases"))
    if model is None:
        return df.withColumn("predicted", F.lit(None).cast("double"))
    return model.transform(df).select(*df.columns, "predicted")


def forecast_test_rows(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Predict each ``test`` row from its observed lags. Return no rows if ``model`` is None."""
    forecasts_df = predict_cases(model, df.filter(is_test()))
    return forecasts_df.limit(0) if model is None else forecasts_df
