"""Read and write published outputs: Parquet tables, CSV reports and JSON documents."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitide import schemas
from epitide.runtime import enable_concurrent_writers, run_concurrently
from epitide.sources import files
from epitide.sources.readers import EXACT_CSV_OPTIONS

FACT_TABLE = "fact"
ARCHIVE_SOURCE = "archive"

# Cap the rows per file: multiline CSV is not splittable, so a single task reads each file.
CSV_FILE_ROWS = 250_000

_REFRESH = "_refresh"

# Leading and trailing whitespace is significant (it distinguishes district codes), and quotes
# are escaped by doubling, as spreadsheets expect.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class IncompleteOutputError(RuntimeError):
    """Raised when a required output is missing or partially written."""


def collect_records(
    df: DataFrame, order_by: Sequence[str | Column] = ()
) -> list[dict[str, Any]]:
    """Collect a small DataFrame (one row per model, feature or period) as a list of dicts.

    Pass DataFrames that grow with the input directly to :meth:`OutputFolder.write_json` instead.
    """
    return [
        row.asDict(recursive=True)
        for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def collect_single_record(df: DataFrame) -> dict[str, Any]:
    """Collect a DataFrame with exactly one row as a dict."""
    (record,) = collect_records(df)
    return record


def _iter_json_chunks(document: Mapping[str, Any]) -> Iterator[str]:
    def serialize(value: Any, depth: int) -> str:
        text = json.dumps(value, ensure_ascii=False, indent=2, allow_nan=False)
        return text.replace("\n", "\n" + "  " * depth)

    yield "{"
    for field_index, (name, value) in enumerate(document.items()):
        yield f"{',' if field_index else ''}\n  {serialize(str(name), 1)}: "
        if isinstance(value, DataFrame):
            yield "["
            for row_index, row in enumerate(value.toLocalIterator()):
                yield f"{',' if row_index else ''}\n    {serialize(row.asDict(recursive=True), 2)}"
            yield "\n  ]"
        else:
            yield serialize(value, 1)
    yield "\n}\n"


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under a base path. Writing an existing name overwrites only that output."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.path}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table of any size in parallel and read it back."""
        files.write_parquet(df, self.location(name), partition_by)
        return self.read_table(name, dict(df.dtypes))

    def write_table_once(self, name: str, df: DataFrame) -> DataFrame:
        """Return the stored table ``name``, writing ``df`` only if no complete table exists."""
        if files.is_complete(self.spark, self.location(name)):
            return self.read_table(name, dict(df.dtypes))
        return self.write_table(name, df)

    def read_table(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read a Parquet table with an explicit schema, raising if it is missing or incomplete."""
        if not files.is_complete(self.spark, self.location(name)):
            raise IncompleteOutputError(
                f"{self.location(name)} is missing or half-written"
            )
        df = self.spark.read.schema(schemas.to_ddl(columns)).parquet(
            self.location(name)
        )
        return df.select(*columns)

    @property
    def _fact(self) -> OutputFolder:
        return OutputFolder(self.spark, self.location(FACT_TABLE))

    def write_fact(self, fact: DataFrame) -> DataFrame:
        """Overwrite the whole fact table with archive cases, partitioned by source and year."""
        archive_df = fact.withColumn("source", F.lit(ARCHIVE_SOURCE))
        enable_concurrent_writers(fact.sparkSession)
        return self.write_table(FACT_TABLE, archive_df, ["source", "year"]).drop(
            "source"
        )

    def write_fact_sources(self, sources: Mapping[str, DataFrame]) -> None:
        """Overwrite the given source partitions. :meth:`read_fact` fails until all are written."""
        fact = self._fact

        def write_source(source: str, cases: DataFrame) -> None:
            enable_concurrent_writers(cases.sparkSession)
            fact.write_table(f"source={source}", cases, ["year"])

        fact.write_json(_REFRESH, {"finished": False})
        run_concurrently(
            self.spark, *(partial(write_source, *item) for item in sources.items())
        )
        fact.write_json(_REFRESH, {"finished": True})

    def read_archive(self) -> DataFrame:
        """Read the archive partition of the fact table."""
        if not files.is_complete(self.spark, self._fact.path):
            raise IncompleteOutputError(f"{self._fact.path} is missing or half-written")
        path = self._fact.location(f"source={ARCHIVE_SOURCE}")
        schema = schemas.to_ddl(schemas.FACT_SCHEMA)
        paths = [path] if files.exists(self.spark, path) else []
        return (
            self.spark.read.schema(schema).parquet(*paths).select(*schemas.FACT_SCHEMA)
        )

    def read_fact(self, columns: Mapping[str, str] = schemas.FACT_SCHEMA) -> DataFrame:
        """Read the fact table, including cases from all sources."""
        if self._fact.read_json(_REFRESH) == {"finished": False}:
            raise IncompleteOutputError(
                f"{self._fact.path} is half-refreshed; refresh it again"
            )
        return self.read_table(FACT_TABLE, columns)

    def write_csv(
        self, name: str, df: DataFrame, order_by: Sequence[str | Column]
    ) -> DataFrame:
        """Write a small report as a single sorted CSV file with a header and read it back."""
        with files.staging_folder(self.spark, self.path) as staging_dir:
            parts_dir = f"{staging_dir}/parts"
            df.repartition(1).sortWithinPartitions(*order_by).write.csv(
                parts_dir, **_CSV_WRITE_OPTIONS
            )
            (part_file,) = (
                n
                for n in files.list_child_names(self.spark, parts_dir)
                if n.startswith("part-")
            )
            files.publish_file(
                self.spark, f"{parts_dir}/{part_file}", self.location(f"{name}.csv")
            )
        return self.read_csv(name, dict(df.dtypes))

    def write_csv_parts(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of any size as row-limited CSV part files with headers and read it back."""
        writer = df.write.option("maxRecordsPerFile", CSV_FILE_ROWS)
        writer.csv(self.location(f"{name}.csv"), mode="overwrite", **_CSV_WRITE_OPTIONS)
        return self.read_csv(name, dict(df.dtypes))

    def read_csv(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read a CSV report with an explicit schema."""
        path = self.location(f"{name}.csv")
        return self.spark.read.csv(
            path, schema=schemas.to_ddl(columns), **EXACT_CSV_OPTIONS
        )

    def write_json(self, name: str, document: Mapping[str, Any]) -> None:
        """Write ``<name>.json`` as a single indented UTF-8 document.

        DataFrame values are serialized as arrays of records. Their rows are streamed to the file,
        so they can be of any size.
        """
        files.write_text(
            self.spark, self.path, f"{name}.json", _iter_json_chunks(document)
        )

    def read_json(self, name: str) -> dict[str, Any] | None:
        """Read ``<name>.json``, or return None if it does not exist."""
        path = self.location(f"{name}.json")
        if not files.exists(self.spark, path):
            return None
        return json.loads(files.read_text(self.spark, path))

    def read_json_row(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read the given top-level fields of a JSON document as a single-row DataFrame."""
        path = self.location(f"{name}.json")
        return self.spark.read.json(
            path, schema=schemas.to_ddl(columns), multiLine=True
        )
