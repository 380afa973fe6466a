"""Materialize intermediate tables in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epitide.runtime import new_temp_path
from epitide.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle
    files are cleaned up as soon as the write completes, since they are no longer needed.
    """
    spark = df.sparkSession
    path = path or new_temp_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`store` function whose tables are deleted when the context exits.

    Any result needed after that must be materialized elsewhere.
    """
    with files.staging_folder(spark, new_temp_path(spark, "work")) as staging_dir:
        yield lambda df: store(df, f"{staging_dir}/{uuid.uuid4().hex}")
