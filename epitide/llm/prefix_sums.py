"""Distributed prefix sums over sorted rows, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitide.llm.scratch import Materializer
from epitide.operators.relational import join_null_safe
from epitide.runtime import broadcast_if_small


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_column: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    keep: Materializer,
) -> DataFrame:
    """Add ``total_before``: the sum of ``value_column`` over the preceding rows of the same group.

    Rows are range-partitioned and summed within each partition, then offset by the group's total in
    earlier partitions. Range boundaries are sampled, so the partitioned rows are materialized to
    ensure that a retried task sees the same ranges as the other tasks.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "range_id", F.spark_partition_id()
    )
    ranges = keep(partitioned)
    running_total = F.sum(value_column).over(
        Window.partitionBy(*group_by).orderBy("range_id")
    )
    range_offsets = keep(
        ranges.groupBy(*group_by, "range_id")
        .agg(F.sum(value_column).alias(value_column))
        .select(
            *group_by,
            "range_id",
            (running_total - F.col(value_column)).alias("total_before"),
        )
    )
    range_window = Window.partitionBy("range_id", *group_by).orderBy(*order_by)
    local_sum = F.sum(value_column).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(
            ranges, broadcast_if_small(range_offsets), ["range_id", *group_by]
        )
        .withColumn(
            "total_before", F.col("total_before") + local_sum - F.col(value_column)
        )
        .drop("range_id")
    )
