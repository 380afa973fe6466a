"""Tests for reading and writing WARC files. All pages and archives are synthetic."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from epitide.llm import queries, statements, warc
from epitide.llm.warc_records import WarcError, encode_record
from epitide.llm.warc_source import WarcDataSource, WarcReader
from tests.llm.support import run_duckdb_query, with_conflicting_columns
from tests.support import assert_tables_equal

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: http://a.example/\r\n"
    b"X-Note: folded\r\n\tline\r\nContent-Length: 12\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
]


def read(path, *predicates, **options):
    reader = WarcReader({"path": str(path), **options})
    assert reader.pushFilters([*predicates]) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "a member per record"],
)
def test_reads_third_party_archives(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    (row,) = read(tmp_path, ds.Not(ds.EqualTo(("target_uri",), "elsewhere")))
    assert (row["payload"], row["headers"]) == (
        b"WARC/1.0\r\n\r\n",
        [("x-note", "folded line")],
    )
    assert len(read(tmp_path / "a.warc", payloads="false")) == 2


def test_filtered_out_payloads_are_not_decompressed(tmp_path):
    random_payload = random.Random(7).randbytes(50_000)
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, random_payload, 6)
    )
    # Corrupt the payload so that any attempt to decompress it fails.
    corrupt_record[-20_000:] = bytes(20_000)
    valid_record = encode_record({"WARC-Type": "metadata"}, b"x", 6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    type_filter = ds.In(("record_type",), ("metadata", "request"))
    assert [row["payload"] for row in read(tmp_path, type_filter)] == [b"x"]
    with pytest.raises(WarcError, match="a.warc.gz"):
        read(tmp_path)


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_RECORDS[1], encode_record({}, b"abc" * 99, 6)]
)
def test_truncated_archive_raises(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content[:-9])
    with pytest.raises(WarcError):
        read(tmp_path, payloads="false")


def test_packs_files_into_partitions_and_skips_in_progress_files(tmp_path):
    for name in [*(f"{n}.warc" for n in range(6)), "6.warc.gz.open"]:
        (tmp_path / name).write_bytes(THIRD_PARTY_RECORDS[0])
    partitions = WarcReader({"path": str(tmp_path), "minPartitions": "3"}).partitions()
    assert [len(partition.paths) for partition in partitions] == [2, 2, 2]


def test_writer_rejects_overwrite_mode():
    with pytest.raises(ValueError, match="never overwritten"):
        WarcDataSource({"path": "anywhere"}).writer(None, overwrite=True)


def test_round_trips_pages_and_deduplicates_payloads(spark, tmp_path, capsys):
    htmls = [*["é" * 50] * 3, *["x" * 99] * 2, None, "", "\r\n\r\nWARC/1.1" * 300_000]
    urls = [None, "http://a.example/\r\nWARC-Type: forged", *["http://b.example/é"] * 6]
    rows = [*zip(range(-1, 7), urls, htmls, strict=True)]
    rows += [rows[0], rows[1], (None, None, htmls[0])]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    archive_dir = str(tmp_path / "my archives")
    warc.write_pages(
        with_conflicting_columns(pages, "digest", "payload"),
        archive_dir,
        file_bytes=500,
    )

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = page_id in (0, 1)
        record_fields = ("revisit", -1) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    actual = [
        tuple(row) for row in warc.index_pages(spark, archive_dir).drop("url").collect()
    ]
    assert sorted(actual, key=str) == sorted(
        (build_expected_row(*row) for row in rows), key=str
    )
    files = [*(tmp_path / "my archives").iterdir()]
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 2 and decompressed.count(htmls[0].encode()) == 3

    records = warc.read_warc(
        spark, archive_dir, F.col("target_uri").startswith("http://")
    )
    records.explain("formatted")
    assert "StringStartsWith(target_uri" in capsys.readouterr().out
    assert records.filter("record_type = 'revisit'").count() == 3
    assert records.count() == 8


def test_empty_input_produces_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string").coalesce(
        1
    )
    warc.write_pages(pages, str(tmp_path / "new"))
    assert warc.index_pages(spark, str(tmp_path / "new")).collect() == []


def test_round_trip_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(statements.ARCHIVED_PAGES_SQL, sample_dir, "pages")
    assert_tables_equal(queries.warc_round_trip(spark, sample_dir), expected)
