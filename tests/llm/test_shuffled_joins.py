"""Tests that operators return the same results when no table is small enough to broadcast."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from epitide.llm import queries, statements
from tests.llm.support import run_duckdb_query, setting
from tests.support import assert_tables_equal


@contextmanager
def without_broadcasts(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        patch(
            "epitide.runtime.fits_broadcast", return_value=False
        ) as mock_fits_broadcast,
    ):
        yield
    assert mock_fits_broadcast.called


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL, "documents"),
        (
            queries.shingle_near_duplicates,
            statements.SHINGLE_NEAR_DUPLICATES_SQL,
            "documents",
        ),
        (queries.warc_round_trip, statements.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["exact copies", "near copies", "archives"],
)
def test_results_match_reference_sql(spark, sample_dir, query, statement, table):
    with without_broadcasts(spark):
        assert_tables_equal(
            query(spark, sample_dir), run_duckdb_query(statement, sample_dir, table)
        )


def test_source_mix_is_unchanged_without_broadcasts(spark, small_dir, capsys):
    expected = queries.source_mix(spark, small_dir).toArrow()
    with without_broadcasts(spark):
        mix_df = queries.source_mix(spark, small_dir)
        assert_tables_equal(mix_df, expected)
        mix_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
