"""General-purpose join, deduplication and ranking operators that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.runtime import broadcast_if_small, fits_broadcast, materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe key equality, keeping the left side's key columns."""
    right_aliases = {key: f"{key}_right" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in ``keys_df`` on all of its columns.

    ``keys_df`` is counted first and broadcast if it is small, which avoids shuffling ``rows``.
    """
    return join_null_safe(
        rows, broadcast_if_small(keys_df), keys_df.columns, "left_semi"
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    Unlike a window function, this supports partial aggregation, so a key with millions of
    rows shuffles only one row per task.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def upsert_rows(
    base: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``base``, resolving conflicts with :func:`get_latest_rows`.

    ``base`` must have one row per key. If ``changes`` is small enough to broadcast, unmatched
    base rows are not shuffled.
    """
    if not fits_broadcast(changes):
        return get_latest_rows(base.unionByName(changes), keys, order_by)
    changed_keys = F.broadcast(changes.select(*keys))
    matched, unmatched = (
        join_null_safe(base, changed_keys, keys, how) for how in ("semi", "anti")
    )
    return unmatched.unionByName(
        get_latest_rows(matched.unionByName(changes), keys, order_by)
    )


def nulls_last_sort_fields(name: str) -> list[Column]:
    """Return struct fields that sort the column in ascending order with nulls last."""
    return [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]


def argmax(label: str, measure: str = "cases") -> Column:
    """Aggregate to the label of the row with the highest measure; ties go to the lowest label."""
    return F.min_by(
        label,
        F.struct((-F.col(measure)).alias("falling"), *nulls_last_sort_fields(label)),
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort rows, adding ``range_id`` and a ``row_id`` consecutive per partition.

    Range boundaries are sampled, so the result is checkpointed: a retried task must see the same
    partitioning as the other tasks.
    """
    id_columns = {
        "range_id": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )


def _range_offsets(ranges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the first row ID, row count and offset from earlier ranges, per group and range."""
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*group_keys).orderBy("range_id")
    )
    return (
        ranges.groupBy(*group_keys, "range_id")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("rows"))
        .withColumn("rows_before", cumulative_rows - F.col("rows"))
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], **keys_by_column: Sequence[str]
) -> DataFrame:
    """Add 1-based row numbers without shuffling an entire group to a single task.

    Rows are range-partitioned by ``order_by`` and numbered within each partition. Each number is
    then offset by its group's row count in earlier partitions.

    Args:
        order_by: Columns that define a total ordering of the rows.
        keys_by_column: Maps each new column to the group keys within which rows are numbered.
    """
    numbered = ranges = _partition_by_range(df, order_by)
    for name, group_keys in keys_by_column.items():
        offsets = _range_offsets(ranges, group_keys).select(
            *group_keys, "range_id", "rows_before"
        )
        local_row_number = F.row_number().over(
            Window.partitionBy("range_id", *group_keys).orderBy("row_id")
        )
        numbered = (
            join_null_safe(numbered, offsets, ["range_id", *group_keys])
            .withColumn(name, F.col("rows_before") + local_row_number)
            .drop("rows_before")
        )
    return numbered.drop("range_id", "row_id")


def first_rows_over_limit(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], limits: DataFrame
) -> DataFrame:
    """For each group that exceeds its ``limit``, return the first excess row and the group size.

    The target row ID is derived by comparing the row counts of the sorted range partitions with
    the limits, so no single task has to sort or scan a very large group.

    Args:
        limits: The ``limit`` of each group. Groups not listed default to 0.
    """
    ranges = _partition_by_range(df, [*group_keys, *order_by])
    offset_in_range = F.col("limit") - F.col("rows_before")
    target_rows = (
        _range_offsets(ranges, group_keys)
        .withColumn("group_rows", F.sum("rows").over(Window.partitionBy(*group_keys)))
        .join(limits, list(group_keys), "left")
        .fillna(0, "limit")
        .filter((offset_in_range >= 0) & (offset_in_range < F.col("rows")))
        .select(
            (F.col("first_row_id") + offset_in_range).alias("row_id"),
            "limit",
            "group_rows",
        )
    )
    return ranges.join(target_rows, "row_id").drop("range_id", "row_id")


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown into expensive expressions.

    When Catalyst pushes down a filter, it inlines the projected expression into every comparison.
    Filters on a generator's output are not pushed down, so here each expression is
    evaluated once per row.
    """
    other_columns = df.colRegex(f"`(?!(?:{'|'.join(columns)})$).*`")
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(other_columns, F.inline(F.array(values)))


def block_filter_pushdown(counts: DataFrame, derived_column: str) -> DataFrame:
    """Prevent filters on a derived grouping column from being pushed below the aggregation."""
    return with_columns_no_pushdown(
        counts, **{derived_column: F.col(derived_column)}
    ).select(*counts.columns)
