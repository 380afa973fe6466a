"""Spark session setup, shared temporary storage and execution tuning helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROW_LIMIT = 500_000
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES_PER_TASK = 100

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression triples the time to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("epitide").config(map=config).getOrCreate()


def _create_warehouse_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory in the warehouse that is deleted on application exit."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = spark._jvm.org.apache.hadoop.fs.Path(
        warehouse_dir, f"scratch-{uuid.uuid4().hex}"
    )
    fs = temp_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(temp_dir)
    fs.deleteOnExit(temp_dir)
    return temp_dir.toString()


def _checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, or else in the warehouse.

    A cluster whose warehouse is a local folder needs the setting, because executors on other
    machines could not see that folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(
            CHECKPOINT_SETTING, None
        ) or _create_warehouse_temp_dir(spark)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for use when no output directory is given."""
    return f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let tasks keep one file open per partition, unless the session already sets a limit.

    By default a task first sorts its rows by partition, spilling several times their stored size.
    The setting is never reverted, because a write that another thread has already planned without
    a sort would then fail.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES_PER_TASK)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the configured number of shuffle partitions.

    Adaptive query execution coalesces partitions by input size. That leaves too few tasks when
    small rows fan out or each require a model fit, so such stages pin their partition count here.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Return whether ``df`` has few enough rows to broadcast, assuming narrow rows."""
    return df.count() <= row_limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it fits; otherwise joins shuffle it."""
    return df.hint("broadcast") if fits_broadcast(df) else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
