"""Test that skew-tolerant row selection and ranking match a plain sort."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from epitide.operators import relational
from tests.support import rows_of


@pytest.fixture
def rows():
    rng = Random(3)
    groups = ["hot"] * 5 + ["a", "b", "c", None]
    return [(rng.choice(groups), rng.randrange(20), row_id) for row_id in range(900)]


@pytest.fixture
def df(spark, rows):
    """Yield skewed data with AQE coalescing off, so the hot key spans several range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.createDataFrame(rows, "team string, score int, id int")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_add_row_numbers_ranks_globally_and_per_group(df, rows):
    team_counts, expected = Counter(), set()
    for row_number, row in enumerate(
        sorted(rows, key=lambda row: (-row[1], row[2])), start=1
    ):
        team_counts[row[0]] += 1
        expected.add((*row, row_number, team_counts[row[0]]))
    numbered_df = relational.add_row_numbers(
        df, [F.desc("score"), "id"], overall=(), in_team=["team"]
    )
    assert set(rows_of(numbered_df)) == expected


def test_first_rows_over_limit_returns_first_excess_row_per_group(spark, df, rows):
    team_rows = {
        team: sorted(row for row in rows if row[0] == team)
        for team in ("hot", "a", "b", "c")
    }
    limits = {
        "hot": 400,
        "a": len(team_rows["a"]),
        "b": len(team_rows["b"]) - 1,
        "absent": 3,
    }
    limits_df = spark.createDataFrame(limits.items(), "team string, limit long")
    actual_df = relational.first_rows_over_limit(
        df.dropna(), ["team"], ["score", "id"], limits_df
    )
    assert set(rows_of(actual_df)) == {
        (*team_rows["hot"][400], 400, len(team_rows["hot"])),
        (*team_rows["b"][-1], limits["b"], len(team_rows["b"])),
        (*team_rows["c"][0], 0, len(team_rows["c"])),
    }


def test_get_latest_rows_ranks_null_lowest(spark):
    rows = [
        (1, None, "first"),
        (1, 5, "later"),
        (2, None, "only"),
        (None, 1, "a"),
        (None, 2, "b"),
    ]
    df = spark.createDataFrame(rows, "id int, version int, text string")
    latest_df = relational.get_latest_rows(df, ["id"], ["version"])
    assert {row[2] for row in rows_of(latest_df)} == {"later", "only", "b"}


@pytest.mark.parametrize("few_changes", [True, False])
def test_upsert_rows_gives_same_result_with_and_without_broadcast(
    spark, monkeypatch, few_changes
):
    monkeypatch.setattr(relational, "fits_broadcast", lambda _: few_changes)
    schema = "id int, version int"
    base_df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (None, 5)], schema)
    changes_df = spark.createDataFrame(
        [(1, 4), (2, 6), (2, 7), (4, 1), (None, 6)], schema
    )
    merged_df = relational.upsert_rows(base_df, changes_df, ["id"], ["version"])
    assert rows_of(merged_df) == [(1, 5), (2, 7), (3, 5), (4, 1), (None, 6)]


def test_semi_join_is_null_safe(spark, df, rows):
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "team string")
    matched_df = relational.semi_join(df, keys_df)
    assert Counter(rows_of(matched_df)) == Counter(
        row for row in rows if row[0] in ("a", None)
    )
