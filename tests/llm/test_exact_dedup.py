"""Tests for exact text deduplication using radix partitioning."""

from collections import defaultdict

import pytest

from epitide.llm import queries, statements
from epitide.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import (
    run_duckdb_query,
    create_documents_df,
    ascii_lower,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal


@pytest.mark.parametrize("folded", [True, False])
def test_duplicate_groups_match_in_memory_grouping(spark, folded):
    # These lengths fall on and around the boundaries of the first radix digits.
    prefixes = [
        "x" * length
        for length in (0, 1, 30, 31, 32, 33, 542, 543, 544, 545, 8_736, 200_000)
    ]
    texts = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("", "", "a", "A", "é", "É", "\0", " ")
    ]
    rows = [*enumerate([*texts, None, None, "alone", *["a crowd"] * 300], start=-40)]

    def dedup_key(text):
        return ascii_lower(text) if folded else text or ""

    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[dedup_key(text)].append(doc_id)
    expected = [
        (n, max(ids := groups[dedup_key(text)]), len(ids), n == max(ids))
        for n, text in rows
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "head", "row", "doc", "group"
    )
    marked_df = mark_exact_duplicates(docs, fold_case=folded)
    assert (
        sorted(marked_df["doc_id", "keep_id", "group_size", "kept"].collect())
        == expected
    )


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "C"),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "id", "others", "a.b"
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (ascii_lower(row.text), row.doc_id, *row[2:])
        for row in deduplicated_df.collect()
    ) == [
        (text, doc_id, *["mine"] * 4)
        for text, doc_id in [("", 3), ("a", 1), ("b", 1), ("c", None)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        statements.EXACT_DUPLICATES_SQL, sample_dir, "documents"
    )
    assert_tables_equal(queries.exact_duplicates(spark, sample_dir), expected)
