"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_CHUNKS_PER_WRITE = 4096


class FileInfo(NamedTuple):
    """A file's qualified path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(spark: SparkSession, uri: str) -> str:
    """Convert a percent-encoded file URI reported by Spark to a path."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()


def as_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_parquet(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the whole table and write a success marker, regardless of session config."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    df.write.options(**options).partitionBy(*partition_by).parquet(
        folder, mode="overwrite"
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names directly inside ``folder``; none if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files(spark: SparkSession, pattern: str) -> list[FileInfo] | None:
    """Recursively list the files matching a glob, sorted by path, or None if nothing matches."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    unvisited = list(fs.globStatus(hadoop_path) or ())
    file_infos = []
    if not unvisited:
        return None
    while unvisited:
        status = unvisited.pop()
        if status.isDirectory():
            unvisited.extend(fs.listStatus(status.getPath()))
        else:
            path = status.getPath().toString()
            file_infos.append(
                FileInfo(path, status.getLen(), status.getModificationTime())
            )
    return sorted(file_infos)


def _get_codec(
    spark: SparkSession, fs: JavaObject, hadoop_path: JavaObject
) -> JavaObject | None:
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    return codec_factory.getCodec(hadoop_path)


def is_compressed(spark: SparkSession, path: str) -> bool:
    """Return whether Spark's readers treat the file as compressed, based on its extension."""
    return _get_codec(spark, *_get_filesystem_and_path(spark, path)) is not None


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file, decompressing it if needed."""
    jvm, (fs, hadoop_path) = spark._jvm, _get_filesystem_and_path(spark, path)
    codec = _get_codec(spark, fs, hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        decompressed = codec.createInputStream(stream) if codec else stream
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(decompressed, "UTF-8")
        )
        return reader.readLine() or ""
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, folder: str, name: str, text: str | Iterable[str]
) -> None:
    """Write a UTF-8 file from a string or chunks, staging it so readers never see a partial file."""
    chunks = iter([text] if isinstance(text, str) else text)
    with staging_folder(spark, folder) as staging_dir:
        fs, hadoop_path = _get_filesystem_and_path(spark, f"{staging_dir}/{name}")
        stream = fs.create(hadoop_path)
        try:
            while buffer := list(islice(chunks, _CHUNKS_PER_WRITE)):
                stream.write("".join(buffer).encode("utf-8"))
        finally:
            stream.close()
        publish_file(spark, f"{staging_dir}/{name}", f"{folder}/{name}")


def publish_file(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Rename a staged file to its target path, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, destination = _get_filesystem_and_path(spark, target_path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(
        fs.makeQualified(hadoop.Path(staged_path)),
        fs.makeQualified(destination),
        options,
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary folder that Spark's readers ignore, and delete it on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
