"""Test that each delivered file is loaded exactly once or recorded with a reason for skipping."""

import shutil
from pathlib import Path

import pytest

from epitide.jobs.export_load import ExportLoader
from epitide.sources import deliveries
from tests.support import DEFAULT_CASE, create_input_df, make_notification, rows_of

HEADER = ";".join(DEFAULT_CASE)


def make_export_file(*weeks):
    """Return the text of a synthetic export file with one case per given week."""
    records = (";".join(make_notification(week=week).values()) for week in weeks)
    return "\n".join([HEADER, *records, ""])


@pytest.fixture
def store(out):
    return ExportLoader(out)


@pytest.fixture
def load(store, tmp_path):
    def write_and_load(inbox, files):
        for name, text in files.items():
            (tmp_path / inbox / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / inbox / name).write_text(text, "utf-8")
        store.load_folder(str(tmp_path / inbox))
        return sorted(row.week for row in store.cases().collect())

    return write_and_load


def test_load_is_idempotent_and_quarantines_invalid_lines(load, store, out, tmp_path):
    accepted_text = f"﻿{make_export_file(1)}\n{make_export_file(1)}"
    assert load(
        "inbox",
        {
            "good.csv": accepted_text,
            "commas.csv": make_export_file(2).replace(";", ","),
        },
    ) == [1, 1]
    assert rows_of(store.cases().select("line_no")) == [(2,), (5,)]

    load("inbox", {"later.csv": make_export_file(3)})
    for table in ("export_files", "export_deliveries"):
        Path(out.location(f"{table}/batch=1/_SUCCESS")).unlink()
    assert store.cases().count() == 2
    assert load("inbox", {}) == [1, 1, 3]
    assert rows_of(store.files().select("accepted")) == [(False,), (True,), (True,)]
    assert rows_of(store.quarantine().select("line_no", "reason")) == [
        (1, "file_rejected"),
        (2, "file_rejected"),
        (4, "year_unreadable"),
    ]

    shutil.copytree(tmp_path / "inbox", tmp_path / "other inbox")
    for _ in range(2):
        assert load("other inbox", {"commas.csv": make_export_file(2)}) == [1, 1, 2, 3]
        assert store.files().count() == 4


def test_files_are_deduplicated_by_full_content(load, store):
    assert load("first", {"export.csv": make_export_file(1, 2)}) == [1, 2]
    assert load("second", {"export.csv": make_export_file(1, 3, 4)}) == [1, 1, 2, 3, 4]
    duplicate_files = {
        "export.csv": make_export_file(1, 2),
        "copy.csv": make_export_file(1, 3, 4),
    }
    assert load("third", duplicate_files) == [1, 1, 2, 3, 4]
    assert rows_of(store.deliveries().groupBy("status").count()) == [
        ("new", 2),
        ("repeat", 2),
    ]


def test_appended_file_loads_only_new_lines(load, store):
    load("inbox", {"export.csv": make_export_file(1, 2)})
    assert load("inbox", {"export.csv": make_export_file(1, 2, 2, 3)}) == [1, 2, 2, 3]
    assert load("late", {"export.csv": make_export_file(1, 2)}) == [1, 2, 2, 3]
    assert rows_of(store.cases().groupBy("file_id").max("line_no").drop("file_id")) == [
        (5,)
    ]
    assert rows_of(store.deliveries().select("status")) == [
        ("grown",),
        ("new",),
        ("repeat",),
    ]


def test_every_file_has_a_status_and_unchanged_files_are_not_reread(
    load, store, monkeypatch
):
    files = {
        "a.csv": make_export_file(1),
        "_b.csv": make_export_file(2),
        "north/c.csv": make_export_file(3),
        "d.csv": "",
    }
    files |= {
        "_old/é [1] {x}+%20*.csv": make_export_file(4),
        "twin.csv": make_export_file(1),
    }
    assert load("inbox", files) == [1, 3, 4]
    assert dict(store.deliveries()["name", "status"].collect()) == {
        **dict.fromkeys(files, "new"),
        **{"_b.csv": "hidden", "d.csv": "empty", "twin.csv": "repeat"},
    }
    monkeypatch.delattr(deliveries, "read_numbered_lines")
    assert load("inbox", {}) == [1, 3, 4]


def test_reloading_lines_table_adds_only_new_lines(spark, store):
    def create_lines_df(text):
        numbered_lines = enumerate(text.splitlines(), start=1)
        rows = (
            {"file_id": 7, "line_no": line_no, "line_text": line}
            for line_no, line in numbered_lines
        )
        return create_input_df(spark, "export_lines", rows)

    for text in (make_export_file(1), make_export_file(1), make_export_file(1, 2)):
        store.load(create_lines_df(text))
    assert rows_of(store.cases().select("file_id", "line_no", "week")) == [
        (7, 2, 1),
        (7, 3, 2),
    ]
