"""Tests for physical plan properties that query results on small data cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from epitide.operators.counts import case_counts
from epitide.operators.summaries import CUBE_FILTERS, build_filter_cube
from epitide.plans.catalog import PLANS
from epitide.plans.folders import cases
from epitide.runtime import (
    MAX_OPEN_FILES_PER_TASK,
    MAX_OPEN_FILES_SETTING,
    enable_concurrent_writers,
)
from epitide.sources import readers
from epitide.sources.batches import FILES_PER_TASK
from epitide.sources.outputs import FACT_TABLE, OutputFolder
from epitide.streaming.corrections import current_reports, merge_versions
from epitide.streaming.ingest import IDS_PER_PARTITION
from epitide.study import DEFAULT_STUDY
from tests.support import (
    make_correction,
    create_input_df,
    make_report,
    rows_of,
    collect_shuffle_metrics,
)

# (plan name, notification columns expected in the scan, maximum number of shuffles)
SHUFFLE_BUDGETS = [
    ("load_audit", {"year", "week"}, 1),
    ("endemic_channel", {"year", "week"}, 3),
    ("region_risk_ranking", {"year", "week", "region", "disease"}, 2),
    (
        "geography_conformed",
        {"year", "week", "region", "province", "district", "geo_code"},
        2,
    ),
    ("district_endemic_channel", {"year", "week", "geo_code"}, 2),
    ("epidemic_episodes", {"year", "week", "geo_code"}, 2),
    ("epidemic_weeks_history", {"year", "week", "geo_code"}, 2),
    ("district_peak_season", {"year", "week", "geo_code"}, 2),
    ("baseline_metrics", {"year", "week", "geo_code"}, 2),
    ("baseline_backtest_by_horizon", {"year", "week", "geo_code"}, 2),
    ("district_seasonal_arima", {"year", "week", "geo_code"}, 2),
    (
        "dashboard_cube",
        {"year", "week", "region", "geo_code", "disease", "sex", "age", "age_unit"},
        3,
    ),
]


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    SHUFFLE_BUDGETS,
    ids=[b[0] for b in SHUFFLE_BUDGETS],
)
def test_cases_are_scanned_once_and_aggregated_before_shuffle(
    spark, small_dir, capsys, name, columns, shuffles
):
    PLANS[name](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)

    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert operators.count("Exchange") <= shuffles
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )
    if "geo_code" in columns:
        assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name", ["regional_features", "climate_pivot", "age_quartiles_approx"]
)
def test_filters_do_not_reevaluate_cleaning_expressions(spark, small_dir, capsys, name):
    PLANS[name](spark, small_dir).explain("formatted")
    conditions = re.findall(r"^Condition : (.*)", capsys.readouterr().out, re.MULTILINE)
    assert conditions
    assert not [
        condition
        for condition in conditions
        if re.search("upper|make_date|try_cast", condition)
    ]


@pytest.mark.parametrize(
    ("name", "owner", "reader"),
    [
        ("star_schema_etl", readers, "read_notifications"),
        ("case_fact", readers, "read_notifications"),
        ("district_climate_lead", readers, "read_notifications"),
        ("decision_report_job", OutputFolder, "read_fact"),
    ],
)
def test_job_scans_input_once(spark, small_dir, monkeypatch, name, owner, reader):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(*args):
        df = original_read(*args)
        input_counts.append(df.count())
        return df.mapInArrow(count_rows, df.schema)

    original_read = getattr(owner, reader)
    input_counts = []
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(owner, reader, read_and_count)
    PLANS[name](spark, small_dir).collect()
    assert input_counts == [rows_read.value]


def test_cube_shuffles_narrower_rows_than_plain_aggregation(spark, sample_dir):
    fact_df = cases(spark, sample_dir, DEFAULT_STUDY)
    counts_df = case_counts(fact_df, "geo_code", *CUBE_FILTERS)
    ((baseline_rows, baseline_bytes),) = collect_shuffle_metrics(
        spark, counts_df.collect
    )
    (cube_rows, cube_bytes), *_ = collect_shuffle_metrics(
        spark, build_filter_cube(fact_df).collect
    )
    assert cube_rows == baseline_rows
    assert cube_bytes < 0.8 * baseline_bytes


# Synthetic labels, some of which resemble abbreviated values, and a non-string column.
@pytest.mark.parametrize(
    "sexes", [["Masculino", "0", "=0", "=", "", "=Masculino", "ñ"], [0, 1]]
)
def test_cube_keeps_edge_case_labels_distinct(spark, sexes):
    geo_codes = ["010101", "010101", "010101 ", None]
    rows = [
        (geo_code, sex, n, n % 2)
        for n, sex in enumerate([*sexes, None], 1)
        for geo_code in geo_codes
    ]
    fact_df = spark.createDataFrame(rows, ["geo_code", "sex", "cases", "is_severe"])
    expected_df = fact_df.cube("sex").agg(
        F.sum("cases"), F.sum("is_severe"), F.count_distinct("geo_code")
    )
    assert rows_of(build_filter_cube(fact_df, ["sex"]).drop("grouped_by")) == rows_of(
        expected_df
    )
    assert build_filter_cube(fact_df.limit(0), ["sex"]).isEmpty()


def get_write_plans(spark, path):
    """Return the physical plans of the session's writes to the given path."""
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    return [plan for plan in plans if f"Arguments: file:{path}," in plan]


FACT_WRITERS = [
    "star_slice",
    "decision_report_job",
    "star_schema_etl",
    "monthly_model_comparison",
]


@pytest.mark.parametrize("name", FACT_WRITERS)
def test_fact_table_is_partitioned_by_year_without_sort_or_shuffle(
    spark, small_dir, out, name
):
    PLANS[name](spark, small_dir, out.path).collect()
    (plan,) = get_write_plans(spark, out.location(FACT_TABLE))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)

    assert "WriteFiles" in operators
    assert not {"Sort", "Exchange"} & set(operators)
    assert all("/source=archive/year=" in file for file in out.read_fact().inputFiles())
    assert spark.conf.get(MAX_OPEN_FILES_SETTING) == str(MAX_OPEN_FILES_PER_TASK)


def test_reports_with_contiguous_ids_are_shuffled_once(spark, out):
    ids = range(IDS_PER_PARTITION - 100, IDS_PER_PARTITION + 100)
    table = current_reports(out)
    corrections = [make_correction(n, n, 1) for n in ids] * 2
    corrections += [
        make_correction(1, ids[0], 2, "WITHDRAW"),
        make_correction(2, ids[1], 2, geo_code=None),
    ]
    batch_df = create_input_df(spark, "feed_corrections", corrections)
    season = DEFAULT_STUDY.next_season()
    shuffles = collect_shuffle_metrics(
        spark, lambda: merge_versions(table, batch_df, season)
    )

    assert len([row_count for row_count, _ in shuffles if row_count >= len(ids)]) == 1
    stored_rows = rows_of(table.read().select("report_id", "geo_code"))
    assert stored_rows == [(ids[1], None), *((n, "010101") for n in ids[2:])]


def test_reports_with_sparse_ids_write_one_file_per_partition(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitions = range(FILES_PER_TASK + 1)
    table = current_reports(OutputFolder(session, out.path))
    reports = [
        make_report(partition * IDS_PER_PARTITION + n, 1)
        for partition in partitions
        for n in range(20)
    ]
    merge_versions(
        table,
        create_input_df(session, "weekly_feed", reports),
        DEFAULT_STUDY.next_season(),
    )
    assert len(table.read().inputFiles()) == len(partitions)
    assert table.read().count() == len(reports)


def test_concurrent_writers_stay_enabled_across_writes(spark, out):
    session = spark.newSession()
    for _ in range(2):
        OutputFolder(session, out.path).write_fact(
            session.sql("SELECT 2024 AS year, 1 AS cases")
        )
        assert session.conf.get(MAX_OPEN_FILES_SETTING) == str(MAX_OPEN_FILES_PER_TASK)


def test_existing_max_open_files_setting_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_OPEN_FILES_SETTING, "3")
    enable_concurrent_writers(session)
    assert session.conf.get(MAX_OPEN_FILES_SETTING) == "3"
