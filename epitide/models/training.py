"""Shared MLlib helpers: deterministic partitioning of training data and model persistence."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from epitide.runtime import materialize
from epitide.sources.outputs import IncompleteOutputError, OutputFolder

# MLlib caches each task's training rows as a single block and scans all of it on every pass.
ROWS_PER_TASK = 500_000


def _num_training_partitions(df: DataFrame) -> int:
    """Return the smallest multiple of the core count that satisfies :data:`ROWS_PER_TASK`."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(df.count() / (cores * ROWS_PER_TASK)))


def partition_training_rows(
    df: DataFrame, row_key: Sequence[str], partitions: int | None = None
) -> DataFrame | None:
    """Repartition and sort the training rows by key. Return None if there are no rows.

    MLlib generates random numbers per partition, so a seed only reproduces a fit given the same
    partitioning and row order. The result is checkpointed because fitting plans its input
    several times.

    Args:
        partitions: Number of partitions. Defaults to one per cluster core, or more for large
            inputs. Set it explicitly to get the same model regardless of cluster size.
    """
    num_partitions = partitions or _num_training_partitions(df)
    train_df = materialize(
        df.repartition(num_partitions, *row_key).sortWithinPartitions(*row_key)
    )
    return None if train_df.isEmpty() else train_df


def fit_pipeline(
    pipeline: Pipeline,
    df: DataFrame,
    row_key: Sequence[str],
    partitions: int | None = None,
) -> PipelineModel | None:
    """Fit reproducibly on rows uniquely keyed by ``row_key``. Return None if there are no rows."""
    train_df = partition_training_rows(df, row_key, partitions)
    # Copying drops the training summary, which references the session and is not serializable.
    return None if train_df is None else pipeline.fit(train_df).copy()


def save_model(output: OutputFolder, name: str, model: PipelineModel | None) -> None:
    """Save a model, or record that none was trained. A partial save is treated as untrained."""
    output.write_json(name, {"trained": False})
    if model is not None:
        model.write().overwrite().save(output.location(name))
        output.write_json(name, {"trained": True})


def has_model(output: OutputFolder, name: str) -> bool:
    """Return whether a trained model has been saved under ``name``."""
    return output.read_json(name) == {"trained": True}


def load_model(output: OutputFolder, name: str) -> PipelineModel | None:
    """Load the model last saved under ``name`` by :func:`save_model`, or None if untrained."""
    state = output.read_json(name)
    if state is None:
        raise IncompleteOutputError(
            f"No model has been saved as {output.location(name)}"
        )
    return PipelineModel.load(output.location(name)) if state["trained"] else None
