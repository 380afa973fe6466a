"""Readers for external inputs: tables, CSV exports and file streams."""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitide import schemas
from epitide.functions.parsing import BYTE_ORDER_MARK
from epitide.sources import files

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2", ".txt")
_CSV_READ_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}

# Null is written as an empty field and the empty string as "". Distinguishing them on read
# requires a different null marker, and a random one cannot collide with real data.
EXACT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which the parser would then strip from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "nullValue": uuid.uuid4().hex,
}

# Above this size, it is worth an extra scan to check whether a CSV file is splittable.
LARGE_CSV_BYTES = 128 * 1024**2

# Matches a line containing exactly one complete record. Whitespace-only lines are excluded
# because Spark skips them only when multiLine is off.
_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"^(?![\x00-\x20&&[^\r]]++\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
)

# Process a backlog in micro-batches of this size, so a failure loses at most one batch of work.
MICRO_BATCH_BYTES = 32 * 1024**3


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet``, or of ``<name>.csv`` if only the CSV exists."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def _normalize_header(header: str) -> str:
    name = header.lstrip(BYTE_ORDER_MARK).lower()
    return schemas.HEADER_ALIASES.get(name, name)


def read_with_schema(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    file_format: str | None = None,
    **csv_options: str | bool,
) -> DataFrame:
    """Read an input and cast its columns by name to the given schema. Extra columns are kept.

    Args:
        columns: Required column names and their types. Values that cannot be cast become
            null.
        file_format: ``csv``, ``table`` for a catalog table, or another Spark format. Defaults to
            CSV with a header for paths with a CSV suffix, and to Parquet otherwise.
        csv_options: Options for Spark's CSV reader, such as ``sep`` and ``encoding``. Quoted
            fields with line breaks require ``multiLine``, which reads each file in a single task.
    """
    file_format = file_format or (
        "csv" if path.lower().endswith(_CSV_SUFFIXES) else "parquet"
    )
    if file_format == "csv":
        raw_df = spark.read.options(**{**_CSV_READ_OPTIONS, **csv_options}).csv(path)
    elif file_format == "table":
        raw_df = spark.read.table(path)
    else:
        raw_df = spark.read.format(file_format).load(path)
    renamed_df = raw_df.toDF(*map(_normalize_header, raw_df.columns))
    actual_types = dict(schemas.require_columns(renamed_df, columns, path).dtypes)
    casts = {
        c: F.col(c).try_cast(dtype)
        for c, dtype in columns.items()
        if actual_types[c] != dtype
    }
    return renamed_df.withColumns(casts) if casts else renamed_df


def read_notifications(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    **csv_options: str | bool,
) -> DataFrame:
    """Read raw notifications as strings from a table or a ``;``-delimited CSV with a header."""
    options = {"sep": ";", **csv_options}
    return read_with_schema(
        spark, path, schemas.NOTIFICATION_SCHEMA, file_format, **options
    )


def read_climate(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read raw monthly climate readings from a table or a CSV with a header."""
    return read_with_schema(spark, path, schemas.CLIMATE_SCHEMA, file_format).select(
        *schemas.CLIMATE_SCHEMA
    )


def _find_splittable_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """Return the CSV files that can be split at any line boundary without corrupting a record."""
    uncompressed_paths = [
        path for path in paths if not files.is_compressed(spark, path)
    ]
    if not uncompressed_paths:
        return set()
    line = F.col("value")
    ends_with_cr = line.endswith("\r")
    # If the header has no trailing carriage return, one at the end of a later line is data.
    header_has_cr = F.first(
        F.when(F.col("_metadata.file_block_start") == 0, ends_with_cr), True
    )
    is_safe = F.bool_and(line.rlike(_COMPLETE_RECORD_PATTERN)) & (
        header_has_cr | ~F.bool_or(ends_with_cr)
    )
    lines = spark.read.text([*map(files.as_pattern, uncompressed_paths)], lineSep="\n")
    file_checks = lines.groupBy("_metadata.file_path").agg(is_safe.alias("is_safe"))
    return {
        files.from_uri(spark, row.file_path)
        for row in file_checks.filter("is_safe").collect()
    }


def read_exact_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str], multi_line: bool = True
) -> DataFrame:
    """Read the given columns from a comma-delimited UTF-8 file with a header, or a folder of them.

    Column order may differ between files. Strings are preserved verbatim: an empty field is null
    and ``""`` is the empty string. A missing column raises immediately, and a malformed number
    fails the job at execution time.

    Large files are split across tasks if they are uncompressed and every line is a single
    well-formed record.

    Args:
        multi_line: Whether quoted fields may contain line breaks. If False, large files are split
            without the validation scan.
    """
    root = files.qualify_path(spark, path)
    paths_by_header = defaultdict(list)
    large_paths = set()
    for file in files.list_files(spark, path) or ():
        if file.size and not re.search("/[_.]", file.path.removeprefix(root)):
            header = files.read_first_line(spark, file.path).lstrip(BYTE_ORDER_MARK)
            paths_by_header[header].append(file.path)
            if file.size > LARGE_CSV_BYTES:
                large_paths.add(file.path)
    if not paths_by_header:
        raise FileNotFoundError(f"There is no CSV file at {path}")

    def cast_field(field: Column, dtype: str) -> Column:
        return (
            field
            if dtype == "string"
            else F.nullif(field, F.lit("")).cast("double").cast(dtype)
        )

    def scan_csv(schema: str, paths: list[str], whole_file: bool) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **{**EXACT_CSV_OPTIONS, "multiLine": whole_file}
        )
        return reader.csv([*map(files.as_pattern, paths)])

    def read_header_group(header: str, paths: list[str]) -> DataFrame:
        names = [*map(_normalize_header, next(csv.reader([header])))]
        if invalid_columns := [name for name in columns if names.count(name) != 1]:
            raise schemas.MissingColumnsError(
                f"Not once in {paths[0]}: {', '.join(invalid_columns)}"
            )
        schema = schemas.to_ddl({str(i): "string" for i in range(len(names))})
        splittable = (
            _find_splittable_files(spark, [p for p in paths if p in large_paths])
            if multi_line
            else set(paths)
        )
        paths_by_mode = {
            True: [p for p in paths if p not in splittable],
            False: sorted(splittable),
        }
        scans = (
            scan_csv(schema, group, whole_file)
            for whole_file, group in paths_by_mode.items()
            if group
        )
        raw_df = reduce(DataFrame.union, scans)
        return raw_df.select(
            *(
                cast_field(raw_df[names.index(c)], t).alias(c)
                for c, t in columns.items()
            )
        )

    return reduce(
        DataFrame.union,
        (read_header_group(*group) for group in paths_by_header.items()),
    )


def require_stream_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> None:
    """Raise if the existing files lack a required column, which a stream would read as all null."""
    try:
        existing_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        schemas.require_columns(existing_df, columns, path)


def read_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    batch_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream.

    Args:
        batch_bytes: Maximum bytes per micro-batch, or None to read all available files.
    """
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    # By default Spark ignores files over a week older than the newest, which can drop late arrivals.
    reader = spark.readStream.schema(schemas.to_ddl(columns)).option(
        "maxFileAge", "36500d"
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)
