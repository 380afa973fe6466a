"""Reproducible k-means clustering, with clusters numbered by size."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitide.models import SEED
from epitide.models.training import partition_training_rows
from epitide.runtime import run_concurrently

# Some initialisations converge to a poor local optimum, so keep the best of several runs.
NUM_RESTARTS = 3
_MAX_ITERATIONS = 100


def cluster_points(
    df: DataFrame,
    key_col: str,
    point_col: str,
    num_clusters: int,
    seed: int = SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each row's ``cluster`` and its Euclidean ``distance`` from the cluster centroid.

    Clusters are numbered from 1 in descending order of size, with ties broken by lowest key.
    Fewer than ``num_clusters`` are returned only if there are fewer distinct points.

    Args:
        key_col: The column that uniquely identifies each row.
        point_col: The column of coordinates, an array of doubles.
        num_partitions: Number of training partitions. Defaults to one per core, or more for
            large inputs.
    """
    partitioned_df = partition_training_rows(df, [key_col], num_partitions)
    if partitioned_df is None:
        return df.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)})

    points_df = partitioned_df.withColumn("features", array_to_vector(F.col(point_col)))
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    params = {"k": num_clusters, "maxIter": _MAX_ITERATIONS, "solver": "row"}
    estimators = (KMeans(**params, seed=seed + n) for n in range(NUM_RESTARTS))
    models = run_concurrently(
        df.sparkSession, *(partial(kmeans.fit, points_df) for kmeans in estimators)
    )
    assigned_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        points_df
    )

    centroids_df = assigned_df.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        F.row_number()
        .over(Window.orderBy(F.count("*").desc(), F.min(key_col)))
        .alias("cluster"),
    )
    squared_diffs = F.zip_with(point_col, "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned_df.join(F.broadcast(centroids_df), "prediction").select(
        *df.columns, "cluster", distance.alias("distance")
    )
