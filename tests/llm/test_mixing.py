"""Tests that source mixing meets its targets, favors high-quality documents and is deterministic."""

import math

import pytest
from pyspark.sql import functions as F

from epitide.llm import mixing, queries
from tests.llm.support import create_documents_df, with_conflicting_columns, split_words


def run_plan_mix(spark, rows, weights, num_partitions=3, **options):
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, size long, quality double"
    )
    docs = with_conflicting_columns(
        docs.repartition(num_partitions), "key", "target", "weight", "doc"
    )
    weights = spark.createDataFrame([*weights.items()], "source string, weight double")
    return mixing.plan_mix(docs, weights, **options).sort("doc_id").toPandas()


def test_size_is_word_count_and_noise_has_low_quality(spark):
    texts = [
        None,
        "",
        " \t",
        "plain prosé",
        "#1 | 2% | $$",
        "a\xa0b\x1cc\vd ",
        "x " * 300_000,
    ]
    scored_df = mixing.with_size_and_quality(
        create_documents_df(spark, enumerate(texts), 1)
    ).sort("doc_id")
    sizes, qualities = zip(*scored_df["size", "quality"].collect(), strict=True)
    assert [*sizes] == [len(split_words(text)) for text in texts]
    assert qualities[:5] == (0, 0, 0, 1, 0)


def test_assigns_weights_round_robin_in_code_point_order(spark):
    sources = spark.createDataFrame(zip([None, "é", "b", "B", "", "b"]), "s string")
    weights = dict(mixing.assign_round_robin_weights(sources, (1, 2, 3), "s").collect())
    assert weights == {"": 1, "B": 2, "b": 3, "é": 1, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    doc_counts = {"tiny": 10, "small": 110, "large": 580, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, source, 10, 1.0) for n, source in enumerate(sources)]
    actual = run_plan_mix(
        spark, rows, {"tiny": 3.0, "small": 2.0, "large": 1.0, None: 2.0}
    )
    actual["taken"] = actual["size"] * actual.copies
    by_source = actual.fillna("none").groupby("source")
    expected_targets = {
        "tiny": 300,
        "small": 3_300,
        "large": 6_400 / 3,
        "none": 12_800 / 3,
    }
    assert by_source.target.first().to_dict() == pytest.approx(expected_targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(expected_targets, abs=5)
    expected_epochs = {"tiny": {3}, "small": {3}, "large": {0, 1}, "none": {1, 2}}
    assert by_source.copies.apply(set).to_dict() == expected_epochs


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    rows = [(n, "web", 5, 4.0 if n % 2 else 1.0) for n in range(20_000)]
    first_run, second_run = (
        run_plan_mix(spark, rows, {"web": 1.0}, num_partitions, share=0.05)
        for num_partitions in (1, 7)
    )
    copies_by_quality = first_run.groupby("quality").copies.sum()
    assert first_run.equals(second_run)
    assert (
        copies_by_quality.sum() == 1_000
        and 3.2 < copies_by_quality[4.0] / copies_by_quality[1.0] < 4.8
    )


def test_copy_counts_are_defined_for_edge_case_rows(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", 10, math.nan),
        (3, "a", 10, -1.0),
        (4, "a", 5, 1.0),
    ]
    rows += [(4, "a", 5, 1.0), (5, "blank", None, 1.0), (None, "unweighted", 10, 1.0)]
    actual = run_plan_mix(spark, rows, {"a": 1.0, "blank": 1.0}, share=0.2)
    assert actual.copies.tolist() == [0, 0, 0, 0, 1, 1, 0]
    assert set(actual.key) == {"mine"}
    assert run_plan_mix(spark, [], {"a": 1.0}).empty


def test_repeats_rows_by_copy_count(spark):
    repeated_df = mixing.repeat_rows(
        spark.range(4).withColumn("copies", F.col("id").cast("int"))
    )
    assert sorted(repeated_df.collect()) == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (3, 3),
    ]


def test_source_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    actual = queries.source_mix(spark, sample_dir).toPandas()
    by_source = actual.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(actual["size"].sum())
    assert (by_source.source_size.first() == by_source["size"].sum()).all()
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (actual.taken <= 3 * actual["size"]).all()
