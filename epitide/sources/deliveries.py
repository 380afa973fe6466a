"""Detect new content in a folder of delivered text files.

Files are identified by a hash of their content, regardless of name, and assigned a status:

- ``repeat``: duplicates previously delivered content, so nothing is loaded.
- ``grown``: starts with all the lines of a previous file of the same name. It reuses that file's
  ID, so only the appended lines are loaded.
- ``new``: any other content, even under a known name.
- ``empty``: has no lines.
- ``hidden``: skipped by Spark's readers because its name starts with ``_`` or ``.``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitide import schemas
from epitide.runtime import broadcast_if_small, materialize
from epitide.sources import files

NEW = "new"
GROWN = "grown"
REPEAT = "repeat"
EMPTY = "empty"
HIDDEN = "hidden"

_LISTING_COLUMNS = {
    "name": "string",
    "path": "string",
    "bytes": "bigint",
    "modified": "bigint",
}
DELIVERY_COLUMNS = {
    **_LISTING_COLUMNS,
    **dict.fromkeys(("lines", "digest", "file_id"), "bigint"),
    "status": "string",
}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively with their relative ``name``, ``path``, size and modification time."""
    file_infos = files.list_files(spark, folder)
    if file_infos is None:
        raise FileNotFoundError(f"{folder} does not exist")
    root = files.qualify_path(spark, folder) + "/"
    rows = [(file.path.removeprefix(root), *file) for file in file_infos]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(_LISTING_COLUMNS)}
    )
    return spark.createDataFrame(table, schemas.to_ddl(_LISTING_COLUMNS))


def read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read UTF-8 text files into ``path``, ``line_no`` and ``line_text`` columns.

    Large files are read in multiple splits. Lines are numbered within each split and offset by
    the line count of the preceding splits, so they are not shuffled and no task holds a whole file.
    """
    lines = materialize(
        spark.read.text([*map(files.as_pattern, paths)]).select(
            F.col("_metadata.file_path").alias("url"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("url").orderBy("split")
    first_line_no = F.sum("lines").over(file_window) - F.col("lines") + 1
    split_offsets = materialize(
        lines.groupBy("url", "split")
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("start"))
        .select(
            "url",
            "split",
            F.url_decode(F.replace("url", F.lit("+"), F.lit("%2B"))).alias("path"),
            (first_line_no - F.col("start")).alias("shift"),
        )
    )
    line_no = (F.col("read_order") + F.col("shift")).cast("int")
    return lines.join(broadcast_if_small(split_offsets), ["url", "split"]).select(
        "path", line_no.alias("line_no"), "line_text"
    )


def _content_hash() -> Column:
    """Return an aggregate hash of all lines and their line numbers, independent of row order."""
    return F.bit_xor(F.xxhash64("line_no", "line_text"))


def _match_previous_versions(
    listing: DataFrame, lines: DataFrame, known: DataFrame
) -> DataFrame:
    """Match each path to its longest prefix among known files of that name, as ``earlier_id``."""
    known_versions = (
        known.select("name", "lines", "digest", "file_id").dropna().distinct()
    )
    candidates = materialize(
        listing.select("name", "path").join(known_versions, "name")
    )
    return (
        lines.join(broadcast_if_small(candidates), "path")
        .filter(F.col("line_no") <= F.col("lines"))
        .groupBy("path", "lines", "digest", "file_id")
        .agg(_content_hash().alias("found"))
        .filter(F.col("found") == F.col("digest"))
        .groupBy("path")
        .agg(
            F.max_by("file_id", "lines").alias("earlier_id"),
            F.max("lines").alias("shared_lines"),
        )
    )


def read_new_content(
    listing: DataFrame, known: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a delivery record per listed file, and the export lines of new or grown files.

    Args:
        known: Previously recorded deliveries.
    """
    paths = [row.path for row in listing.select("path").toLocalIterator()]
    lines = read_numbered_lines(listing.sparkSession, paths)
    file_digests = materialize(
        lines.groupBy("path").agg(
            F.count("*").alias("lines"), _content_hash().alias("digest")
        )
    )
    first_paths = file_digests.groupBy("digest").agg(F.min("path").alias("first_path"))
    known_ids = known.groupBy("digest").agg(F.min("file_id").alias("known_id"))
    # Only the latest version can grow. Lines appended to an older one would conflict with loaded lines.
    latest_versions = known.groupBy(F.col("file_id").alias("earlier_id"))
    latest_versions = latest_versions.agg(F.max("lines").alias("shared_lines"))
    grown_files = (
        _match_previous_versions(listing, lines, known)
        .join(latest_versions, ["earlier_id", "shared_lines"])
        .join(file_digests, "path")
        .groupBy("earlier_id")
        .agg(F.min("digest").alias("digest"))
        .groupBy("digest")
        .agg(F.min("earlier_id").alias("earlier_id"))
    )
    status = (
        F.when(
            F.col("name").rlike(r"(^|/)[_.][^/]*$") & F.col("lines").isNull(), HIDDEN
        )
        .when(F.col("lines").isNull(), EMPTY)
        .when(
            F.col("known_id").isNotNull() | (F.col("path") != F.col("first_path")),
            REPEAT,
        )
        .when(F.col("earlier_id").isNotNull(), GROWN)
        .otherwise(NEW)
    )
    files_with_ids = (
        file_digests.join(first_paths, "digest")
        .join(known_ids, "digest", "left")
        .join(grown_files, "digest", "left")
        .withColumn("file_id", F.coalesce("known_id", "earlier_id", "digest"))
    )
    deliveries = materialize(
        listing.join(files_with_ids, "path", "left").withColumn("status", status)
    )
    files_to_load = deliveries.filter(F.col("status").isin(NEW, GROWN)).select(
        "path", "file_id"
    )
    return deliveries, lines.join(broadcast_if_small(files_to_load), "path").select(
        *schemas.EXPORT_LINE_SCHEMA
    )
