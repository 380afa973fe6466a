"""Write web pages to WARC files with payload deduplication, and read them back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitide.llm.scratch import store, working_tables
from epitide.llm.warc_source import TARGET_FILE_BYTES, WarcDataSource
from epitide.runtime import broadcast_if_small
from epitide.sources import files

PAGE_ID_HEADER = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    payloads: bool = True,
) -> DataFrame:
    """Read the records from a WARC file, or from all WARC files under a directory.

    Missing headers are null, and a directory with no archives yields no rows. A truncated or
    malformed archive fails the job rather than silently dropping records.

    Args:
        condition: A row filter. Predicates on header columns are evaluated before payload decoding.
        payloads: Whether to decode payloads.
    """
    register(spark)
    options = {
        "payloads": payloads,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = (
        spark.read.format("warc")
        .options(**options)
        .load(files.qualify_path(spark, path))
    )
    # Spark reuses one Python reader per load, so a filter pushed down by one query would leak into
    # later queries. The generator prevents this, since filters are not pushed through it.
    return records.filter(condition).select(F.inline(F.array(F.struct("*"))))


def _record_id(page_id: Column, digest: Column, date: str) -> Column:
    """Derive a deterministic version 8 UUID for a record, so that ids are stable across retries."""
    record_hash = F.sha2(
        F.concat_ws("/", F.lit(date), digest, page_id.cast("string")), 256
    )
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def write_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Append one WARC record per row of ``page_id``, ``url`` and ``html`` to ``archive_dir``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a ``response``. The rest become ``revisit`` records that refer to it and have
    no payload. Only digests are aggregated, and pages are not shuffled unless there are too many
    duplicate digests to broadcast.

    A null html becomes an empty payload, and a null url becomes ``about:blank``. A page with a null
    id is always a response. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    register(pages.sparkSession)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(pages["html"].cast("binary"), F.lit(b""))
    page_payloads = pages.select("page_id", "url", payload.alias("payload"))
    page_payloads = page_payloads.withColumn("digest", F.sha2("payload", 256))
    page_id = F.col("page_id")
    digest = F.col("digest")
    first_id = F.col("first_id")
    is_revisit = F.coalesce(page_id > first_id, F.lit(False))
    extra_headers = F.create_map(
        *(F.lit(PAGE_ID_HEADER), page_id.cast("string")),
        *(F.lit("WARC-Profile"), F.when(is_revisit, REVISIT_PROFILE)),
    )
    http_headers = F.concat(F.lit(_HTTP_HEADERS), F.length("payload").cast("string"))
    with working_tables(pages.sparkSession) as materialize:
        duplicate_digests = materialize(
            page_payloads.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
            .filter("pages > 1")
        )
        records = page_payloads.join(
            broadcast_if_small(duplicate_digests), "digest", "left"
        ).select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id(page_id, digest, date).alias("record_id"),
            F.lit(date).alias("date"),
            F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias(
                "target_uri"
            ),
            F.concat(F.lit("sha256:"), digest).alias("payload_digest"),
            F.when(is_revisit, _record_id(first_id, digest, date)).alias("refers_to"),
            F.lit("application/http; msgtype=response").alias("content_type"),
            extra_headers.alias("headers"),
            http_headers.cast("binary").alias("http_headers"),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
        output_path = files.qualify_path(pages.sparkSession, archive_dir)
        records.write.format("warc").option("fileBytes", file_bytes).mode(
            "append"
        ).save(output_path)


def index_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the payload size and SHA-256 digest of each page, computed from the archives.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``. A revisit reports the payload size, digest and page id of the response
    it refers to, or nulls if that record is missing from the directory.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    common_columns = [page_id, "record_type", F.col("target_uri").alias("url")]
    responses = store(
        read_warc(spark, archive_dir, "record_type = 'response'").select(
            *common_columns,
            "record_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    revisits = store(
        read_warc(spark, archive_dir, "record_type = 'revisit'", payloads=False).select(
            *common_columns, F.col("refers_to").alias("record_id")
        )
    )
    referenced_responses = store(
        responses.join(revisits.select("record_id").distinct(), "record_id", "semi")
        .dropDuplicates(["record_id"])
        .select(
            "record_id",
            "payload_bytes",
            "payload_digest",
            F.col("page_id").alias("refers_to"),
        )
    )
    return (
        revisits.join(broadcast_if_small(referenced_responses), "record_id", "left")
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )
