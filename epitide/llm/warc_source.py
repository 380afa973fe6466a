"""A Python data source, ``warc``, that reads and writes web archives in shared storage.

The reader bin-packs files into partitions and supports predicate pushdown on header columns. It
parses each record's headers first, and decompresses the payload only if they match the filters.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from epitide.llm import storage
from epitide.llm.warc_records import Record, WarcError, encode_record, read_records

TARGET_FILE_BYTES = 128 * 1024**2

# Maps column names to standard WARC headers. All other headers go in the ``headers`` map column.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_BATCH_BYTES = 8 * 1024**2
_ROW_BYTES = 2048
_OPEN_COST_BYTES = 1024**2
_BLANK_LINE = b"\r\n\r\n"

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def _is_header_predicate(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_predicate(predicate.child)
    columns = {(name,) for name in (*HEADER_COLUMNS, "content_length")}
    is_supported = isinstance(predicate, (*_COMPARISONS, ds.IsNull, ds.IsNotNull))
    return is_supported and predicate.attribute in columns


def _evaluate_predicate(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class _FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Reads a single file, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Options:
        payloads: If ``false``, payloads are not decoded and are returned as null.
        partitionBytes: Small files are packed into partitions up to this size.
        minPartitions: Suggested minimum partition count. Lowers the partition size if needed.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.with_payloads = options.get("payloads", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", TARGET_FILE_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.predicates: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> Sequence[_FileGroup]:
        filesystem, root = storage.resolve_filesystem(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        costs = {file.path: file.size + _OPEN_COST_BYTES for file in files}
        max_bytes = min(self.partition_bytes, sum(costs.values()) / self.min_partitions)
        file_groups, group_bytes = [_FileGroup([])], 0
        for path in sorted(costs, key=costs.get, reverse=True):
            if group_bytes and group_bytes + costs[path] > max_bytes:
                file_groups.append(_FileGroup([]))
                group_bytes = 0
            file_groups[-1].paths.append(path)
            group_bytes += costs[path]
        return file_groups

    def _row(self, record: Record) -> dict | None:
        row = {
            col: record.fields.pop(name.lower(), None)
            for col, name in HEADER_COLUMNS.items()
        }
        row["content_length"] = record.length
        if not all(
            _evaluate_predicate(predicate, row) for predicate in self.predicates
        ):
            return None
        row["headers"] = list(record.fields.items())
        if self.with_payloads:
            row["payload"] = record.read_block()
            if (row["content_type"] or "").startswith("application/http"):
                row["http_headers"], _, row["payload"] = row["payload"].partition(
                    _BLANK_LINE
                )
        return row

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = storage.resolve_filesystem(self.path)
        with io.BufferedReader(filesystem.open_input_file(path), 256 * 1024) as file:
            try:
                for row in filter(None, map(self._row, read_records(file))):
                    yield row | {"file": path}
            except (WarcError, EOFError, zlib.error) as error:
                raise WarcError(f"{path}: {error}") from error

    def read(self, partition: _FileGroup) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _SCHEMA)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _SCHEMA)


class WarcWriter(ds.DataSourceArrowWriter):
    """Appends ``.warc.gz`` files to a directory, from rows with any of the reader's columns.

    Files keep an ``.open`` suffix until the whole job commits, so readers never see output from
    failed or duplicate task attempts.

    Options:
        fileBytes: Roll over to a new file at this size, so later reads can run in parallel.
        level: The gzip compression level, from 1 to 9.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", TARGET_FILE_BYTES))
        self.level = int(options.get("level", 4))

    def _encode(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers |= dict(row.get("headers") or ())
        fields = {name: value for name, value in headers.items() if value is not None}
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = row["http_headers"] + _BLANK_LINE + block
        return encode_record(fields, block, self.level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FileGroup:
        filesystem, output_dir = storage.resolve_filesystem(self.path)
        chunks = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        staged_files = _FileGroup([])
        for first_record in records:
            filesystem.create_dir(output_dir)
            staged_files.paths.append(f"{output_dir}/{uuid.uuid4().hex}.warc.gz.open")
            with filesystem.open_output_stream(
                staged_files.paths[-1], None, 1024**2
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return staged_files

    def commit(self, messages: list[_FileGroup | None]) -> None:
        filesystem, output_dir = storage.resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[_FileGroup | None]) -> None:
        filesystem, _ = storage.resolve_filesystem(self.path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)


class WarcDataSource(ds.DataSource):
    """WARC data source with one row per record.

    Reading requires ``spark.sql.python.filterPushdown.enabled``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(self.options)
