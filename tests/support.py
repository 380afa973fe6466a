"""Shared test helpers for building small inputs and comparing tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epitide.operators.cleaning import build_fact
from epitide.plans import sql
from epitide.plans.catalog import PLANS
from epitide.plans.folders import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

TABLE_SCHEMAS = {
    **INPUT_TABLES,
    "notifications": {**INPUT_TABLES["notifications"], "locality_code": "string"},
    "road_accidents": {**INPUT_TABLES["road_accidents"], "narrative": "string"},
}

# Synthetic default case. Tests override only the fields they exercise.
DEFAULT_CASE = {
    "region": "NORTE",
    "province": "ALTA",
    "district": "UNO",
    "geo_code": "010101",
    "health_office": "OFICINA NORTE",
    "disease": "FIEBRE SIN SIGNOS DE ALARMA",
    "diagnosis_code": "A97.0",
    "year": "2024",
    "week": "7",
    "age": "30",
    "age_unit": "A",
    "sex": "F",
}


def make_notification(**fields: object) -> dict[str, str | None]:
    """Build a raw notification row, converting non-null values to strings."""
    return {
        **DEFAULT_CASE,
        **{k: None if v is None else str(v) for k, v in fields.items()},
    }


def make_report(report_id: int, day: int, **fields: object) -> dict:
    """Build a feed report for the new season, filed on the given day of March 2025."""
    case = make_notification(**{"year": 2025, **fields})
    return {"report_id": report_id, "reported_at": datetime(2025, 3, day), **case}


def make_correction(
    correction_id: int, report_id: int, day: int, kind: str = "AMEND", **fields: object
) -> dict:
    """Build a correction to a report, made on the given day of April 2025."""
    metadata = {"correction_id": correction_id, "corrected_at": datetime(2025, 4, day)}
    return {**make_report(report_id, 1, **fields), **metadata, "change_kind": kind}


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with an input table's schema. Omitted columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_fact_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a fact DataFrame from raw notification rows."""
    return build_fact(create_input_df(spark, "notifications", rows))


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table in the data directory as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def create_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data directory and return its path. Other tables are empty."""
    for table_name in TABLE_SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def run_duckdb_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the library's named SQL statement in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).to_view(path.stem)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def run_plans(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Run plans in a thread pool. Each future holds a plan's Arrow table or its exception."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda plan: plan(spark, data_dir).toArrow(), PLANS[name])
            for name in names
        }


def collect_shuffle_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run an action and return (records, bytes) for each of its shuffle writes, in stage order."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long-running session, Spark evicts skipped stages from the status store first.
    retained_stage_ids = sorted(filter(sc.statusTracker().getStageInfo, stage_ids))
    stages = map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)
    shuffle_writes = (
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    )
    return [
        (num_records, num_bytes)
        for num_records, num_bytes in shuffle_writes
        if num_records
    ]


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first to tolerate floating-point noise."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=1.5e-9)
        return a == b

    for actual_row, expected_row in zip(
        rows_of(actual), rows_of(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
