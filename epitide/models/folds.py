"""Aggregate monthly series into train/test folds, with one row per model fit.

A fold has the series keys and four arrays sorted by month, each bounded by the number of months:
``history`` (the training cases), ``inputs`` (the features of all training and then all test
months, flattened in row-major order), and the ``year_month`` and ``actual`` cases of the test
months.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.functions.periods import year_from_month_key
from epitide.operators.features import MIN_TRAIN_ROWS, is_test, is_train
from epitide.operators.series import series_window
from epitide.schemas import to_ddl


def _month_struct(feature_cols: Sequence[str]) -> Column:
    features = F.array(*feature_cols).cast("array<double>")
    return F.struct("year_month", "cases", features.alias("inputs"))


def _flatten_folds(nested_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return nested_df.select(
        *keys,
        F.size("train").cast("long").alias("train_rows"),
        F.col("train.cases").alias("history"),
        F.flatten(F.concat("train.inputs", "test.inputs")).alias("inputs"),
        F.col("test.year_month").alias("year_month"),
        F.col("test.cases").alias("actual"),
    )


def holdout_folds(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Build one fold per series, using the ``split`` column to separate train and test rows."""

    def collect_months(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, _month_struct(feature_cols)))
        )

    train = collect_months(is_train()).alias("train")
    test = collect_months(is_test()).alias("test")
    return _flatten_folds(df.groupBy(*keys).agg(train, test), keys)


def walk_forward_folds(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str], first_year: int
) -> DataFrame:
    """Build one expanding-window fold per series and month, starting in ``first_year``."""
    train_window = series_window(keys, "year_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    nested_df = df.withColumns(
        {
            "train": F.collect_list(_month_struct(feature_cols)).over(train_window),
            "test": F.array(_month_struct(feature_cols)),
        }
    )
    is_eligible = (year_from_month_key(F.col("year_month")) >= first_year) & (
        F.size("train") >= MIN_TRAIN_ROWS
    )
    return _flatten_folds(nested_df.filter(is_eligible), keys)


def fit_folds(
    folds_df: DataFrame,
    fit_fn: Callable[[pd.DataFrame], Iterable[tuple]],
    **result_fields: str,
) -> DataFrame:
    """Apply ``fit_fn`` to the folds, replacing their training data with the result columns.

    Args:
        fit_fn: Takes a batch of folds and yields one tuple per fold, in order.
        result_fields: The column name and DDL type of each value in those tuples.
    """
    passthrough_fields = dict(folds_df.drop("history", "inputs").dtypes)

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[list(passthrough_fields)].join(
                pd.DataFrame(list(fit_fn(batch)), columns=list(result_fields))
            )

    return folds_df.mapInPandas(
        fit_batches, to_ddl({**passthrough_fields, **result_fields})
    )
