"""Tests for readers, published outputs and incrementally updated tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from epitide import schemas
from epitide.operators import relational
from epitide.runtime import new_temp_path
from epitide.sources import deliveries, readers
from epitide.sources.batches import AppendTable, KeyedTable, RangePartitioning
from epitide.sources.outputs import IncompleteOutputError
from tests.support import (
    DEFAULT_CASE,
    assert_tables_equal,
    create_fact_df,
    make_notification,
    rows_of,
    collect_shuffle_metrics,
)

# Synthetic labels that a naive CSV writer or reader would corrupt.
EDGE_CASE_LABELS = [
    None,
    "",
    " a ",
    "\tb",
    'c,"d";',
    "e\nf",
    "#g",
    "Ñ\ufffd",
    "007",
    "\\",
    "null",
]
VERSIONED_SCHEMA = {"id": "int", "version": "int", "text": "string"}


def test_csv_report_round_trips_as_single_sorted_file(spark, out):
    df = spark.createDataFrame(
        enumerate(EDGE_CASE_LABELS), "n int, label string"
    ).repartition(3)
    out.write_csv("report", df.limit(1), ["n"])
    stored_df = out.write_csv("report", df, [F.desc("n")])
    assert_tables_equal(stored_df, df)
    lines = Path(out.location("report.csv")).read_text(encoding="utf-8").splitlines()
    assert lines[:2] == ["n,label", "10,null"]
    assert [path.name for path in Path(out.path).glob("[!.]*")] == ["report.csv"]


def test_fact_table_preserves_types_and_leading_zeros(spark, out):
    out.write_fact(create_fact_df(spark, [make_notification(year=2001)]))
    fact_df = create_fact_df(
        spark,
        [make_notification(), make_notification(year=2023, region=None, age=None)],
    )
    out.write_fact(fact_df)
    assert_tables_equal(out.read_fact(), fact_df)


def test_reading_missing_or_partially_written_table_raises(spark, out):
    with pytest.raises(IncompleteOutputError):
        out.read_fact()
    out.write_fact(create_fact_df(spark, [make_notification()]))
    Path(out.location("fact/_SUCCESS")).unlink()
    with pytest.raises(IncompleteOutputError):
        out.read_fact()


def test_json_is_written_as_unescaped_utf8(out):
    assert out.read_json("report") is None
    out.write_json("report", {"level": "old"})
    out.write_json("report", {"level": "Crítico"})
    assert "Crítico" in Path(out.location("report.json")).read_text(encoding="utf-8")
    assert rows_of(out.read_json_row("report", {"level": "string"})) == [("Crítico",)]


def test_large_dataframe_is_streamed_to_json_without_truncation(spark, out):
    out.write_json(
        "report", {"none": spark.range(0), "rows": spark.range(120_000), "after": [1]}
    )
    expected_rows = [{"id": row_id} for row_id in range(120_000)]
    assert out.read_json("report") == {"none": [], "rows": expected_rows, "after": [1]}


def test_single_nul_character_is_not_read_as_null(spark, out):
    df = spark.createDataFrame(enumerate(["\0", None]), "n int, label string")
    assert_tables_equal(out.write_csv("report", df, ["n"]), df)


@pytest.mark.parametrize(
    ("encoding", "start"), [("UTF-8", "\ufeff"), ("ISO-8859-1", "")]
)
def test_notifications_are_read_from_csv_with_spanish_headers(
    spark, tmp_path, encoding, start
):
    spanish_headers = {
        column: alias for alias, column in schemas.HEADER_ALIASES.items()
    }
    case = dict(reversed({**DEFAULT_CASE, "region": "PEÑA"}.items()))
    path = tmp_path / "cases.csv"
    header = ";".join(spanish_headers[name].upper() for name in case)
    path.write_text(f"{start}{header}\n{';'.join(case.values())}\n", encoding=encoding)
    raw_df = readers.read_notifications(spark, str(path), encoding=encoding)
    assert raw_df.first().asDict() == case


def test_multiline_option_allows_newlines_in_quoted_fields(spark, tmp_path):
    case = {**DEFAULT_CASE, "disease": '"FIEBRE\nGRAVE"'}
    path = tmp_path / "cases.csv"
    path.write_text(f"{';'.join(case)}\n{';'.join(case.values())}\n")
    raw_df = readers.read_notifications(spark, str(path), multiLine=True)
    assert rows_of(raw_df.select("disease", "year")) == [("FIEBRE\nGRAVE", "2024")]


def test_climate_csv_is_cast_to_declared_schema(spark, tmp_path):
    path = tmp_path / "climate.csv"
    path.write_text(
        "year_month,region,temperature,humidity,precipitation\n202401,SUR,21.5,n/a,\n"
    )
    assert rows_of(readers.read_climate(spark, str(path))) == [
        ("SUR", 202401, 21.5, None, None)
    ]


def test_input_missing_required_column_raises(spark, tmp_path):
    path = tmp_path / "climate.csv"
    path.write_text("region,year_month\nSUR,202401\n")
    with pytest.raises(schemas.MissingColumnsError, match="temperature"):
        readers.read_climate(spark, str(path))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"{n}\r\n" for n in range(1, 2001)))
    (tmp_path / "short.csv").write_text("1\n2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = rows_of(
            deliveries.read_numbered_lines(spark, [*map(str, tmp_path.iterdir())])
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 2002
    assert len({path for path, _, _ in lines}) == 2
    assert all(text == str(line_number) for _, line_number, text in lines)


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, out):
    table = AppendTable(spark, out.path, {"id": "bigint"})
    assert table.read().isEmpty()
    table.append(0, spark.range(2))
    table.append(0, spark.range(9))
    table.append(1, spark.range(5, 8))
    Path(out.location("batch=1/_SUCCESS")).unlink()
    assert rows_of(table.read()) == [(0,), (1,)]
    table.append(1, spark.range(5, 6))
    assert rows_of(table.read()) == [(0,), (1,), (5,)]


@pytest.fixture
def merge(spark):
    def merge_batches(table, *batches):
        for rows in batches:
            batch_df = spark.createDataFrame(rows, schemas.to_ddl(VERSIONED_SCHEMA))
            table.merge(
                table.last_batch_id() + 1, batch_df, delete_when=F.col("text").isNull()
            )

    return merge_batches


@pytest.mark.parametrize("ranges", [None, RangePartitioning("id")])
@pytest.mark.parametrize("compact_every", [2, 16])
def test_merge_applies_inserts_updates_and_deletes(
    spark, out, merge, compact_every, ranges
):
    table = KeyedTable(
        spark, out.path, VERSIONED_SCHEMA, ["id"], (), compact_every, ranges
    )
    merge(
        table, [(1, 0, "a"), (2, 0, "b"), (None, 0, "c")], [(1, 0, "A"), (2, 0, None)]
    )
    merge(table, [(3, 0, "d"), (None, 0, "C")])
    assert rows_of(table.read().select("text")) == [("A",), ("C",), ("d",)]
    assert rows_of(table.read(as_of=0).select("text")) == [("a",), ("b",), ("c",)]
    keys_df = spark.createDataFrame([(2,), (None,)], "id int")
    assert rows_of(table.read(only=keys_df)) == [(None, 0, "C")]


@pytest.mark.parametrize("compact_every", [2, 16])
def test_stale_version_does_not_override_update_or_delete(
    spark, out, merge, compact_every
):
    table = KeyedTable(
        spark, out.path, VERSIONED_SCHEMA, ["id"], ["version"], compact_every
    )
    merge(table, [(1, 5, "new")], [(2, 5, None)], [(1, 4, "old"), (2, 4, "old")])
    assert rows_of(table.read()) == [(1, 5, "new")]


def test_compaction_rewrites_only_changed_partitions(spark, out, merge):
    table = KeyedTable(
        spark,
        out.path,
        VERSIONED_SCHEMA,
        ["id"],
        compact_every=2,
        ranges=RangePartitioning("id", 10),
    )
    merge(
        table,
        [(1, 0, "a"), (11, 0, "b")],
        [(21, 0, "c")],
        [(12, 0, "d")],
        [(21, 0, None)],
    )
    rewritten_dirs = Path(out.path, "snapshots/batch=3").glob("part=*")
    assert [partition_dir.name for partition_dir in rewritten_dirs] == ["part=1"]
    assert rows_of(table.read().select("text")) == [("a",), ("b",), ("d",)]


def test_first_batch_transitions_require_no_shuffle(spark, out, merge):
    table = KeyedTable(spark, out.path, VERSIONED_SCHEMA, ["id"], ["version"])
    transitions = []
    merge(table, [(1, 5, "a"), (2, 5, None), (None, None, "c")], [(1, 6, "later")])
    assert (
        collect_shuffle_metrics(
            spark, lambda: transitions.extend(map(rows_of, table.transitions(0)))
        )
        == []
    )
    assert transitions == [[], [(1, 5, "a"), (None, None, "c")]]


@pytest.mark.parametrize("compact_every", [1, 16])
def test_transitions_prune_unrequested_columns(spark, out, merge, compact_every):
    table = KeyedTable(
        spark, out.path, VERSIONED_SCHEMA, ["id"], ["version"], compact_every
    )
    merge(table, [(1, 5, "a"), (2, 5, "b"), (None, None, "c")])
    merge(table, [(1, 4, "older"), (2, 6, None), (3, 1, "new"), (None, 1, "C")], [])
    before, after = map(rows_of, table.transitions(1, columns=[]))
    assert before == [(1, 5), (2, 5), (None, None)]
    assert after == [(1, 5), (3, 1), (None, 1)]
    assert [*map(rows_of, table.transitions(2, columns=[]))] == [[], []]


def test_read_shuffles_only_changed_partitions(spark, out, merge, monkeypatch):
    monkeypatch.setattr(relational, "fits_broadcast", lambda _: False)
    table = KeyedTable(
        spark, out.path, VERSIONED_SCHEMA, ["id"], ranges=RangePartitioning("id", 10)
    )
    actual = []
    rows = [(n, 0, "old") for n in (*range(100), None)]
    table.replace(0, spark.createDataFrame(rows, schemas.to_ddl(VERSIONED_SCHEMA)))
    merge(table, [(1, 0, "new"), (None, 0, "new")], [], [(2, 0, None), (100, 0, "new")])
    shuffles = collect_shuffle_metrics(
        spark, lambda: actual.extend(rows_of(table.read()["id", "text"]))
    )

    expected = {n: "old" for n in range(100) if n != 2} | dict.fromkeys(
        (1, 100, None), "new"
    )
    assert len(actual) == len(expected) and dict(actual) == expected
    assert max(row_count for row_count, _ in shuffles) <= 15


def test_temp_path_is_under_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_temp_path(spark, "outputs")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(sparkContext=context, conf=conf), "outputs")


def test_temp_path_falls_back_to_warehouse_dir(spark):
    checkpoint_dirs = [None]
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": warehouse_dir}
    session = SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert new_temp_path(session, "outputs").startswith(f"{warehouse_dir}/scratch-")


def test_csv_from_single_large_partition_is_read_back_in_parallel(spark, out):
    label = F.concat(F.lit("line\n"), "id").alias("label")
    df = spark.range(600_000, numPartitions=1).select("id", label)
    stored_df = out.write_csv_parts("cases", df)
    partition_counts = [
        row_count
        for _, row_count in rows_of(stored_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(stored_df.inputFiles()) == 3
    assert len(partition_counts) >= min(2, spark.sparkContext.defaultParallelism)
    assert sum(partition_counts) == 600_000
    assert df.exceptAll(stored_df).isEmpty()
