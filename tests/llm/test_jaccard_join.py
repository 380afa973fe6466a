"""Tests that the Jaccard join yields the same components as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitide.llm import queries, statements
from epitide.llm.divide_skip import merge_skip
from epitide.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.support import (
    run_duckdb_query,
    create_documents_df,
    random_words,
    setting,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal


def brute_force_components(rows, size, threshold_percent):
    def build_shingles(words):
        starts = range(max(len(words) - size + 1, 1) if words else 0)
        return {tuple(words[start : start + size]) for start in starts}

    shingle_sets = {doc_id: build_shingles(split_words(text)) for doc_id, text in rows}
    components, link_counts = {doc_id: {doc_id} for doc_id in shingle_sets}, Counter()
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
            link_counts.update((a, b))
    return sorted(
        (n, len(shingle_sets[n]), min(components[n]), link_counts[n])
        for n in shingle_sets
    )


def generate_near_duplicate_corpus(seed):
    """Generate clusters of near-duplicates through successive word edits, many sharing boilerplate."""
    rng, texts = random.Random(seed), []
    boilerplate = random_words(rng, 25)
    for num_variants in [120, *[8] * 40]:
        cluster = [
            random_words(rng, rng.randrange(1, 90)) + boilerplate * rng.randrange(2)
        ]
        for _ in range(num_variants):
            words = rng.choice(cluster[-4:])
            position = rng.randrange(len(cluster[0]))
            inserted_words = random_words(rng, rng.randrange(3))
            num_removed = rng.randrange(3)
            cluster.append(
                words[:position] + inserted_words + words[position + num_removed :]
            )
        texts += map(" ".join, cluster)
    texts += [
        None,
        None,
        "",
        " \n",
        "A",
        "a",
        "É",
        "é",
        "a b",
        "a  B",
        "a b a b a b",
        "b a b a b",
    ]
    return [*zip(rng.sample(range(-(10**4), 10**4), len(texts)), texts, strict=True)]


@given(st.lists(st.sets(st.integers(0, 20)).map(sorted)), st.integers(1, 6))
def test_merge_skip_returns_values_meeting_count_threshold(sorted_lists, threshold):
    counts = sorted(Counter(chain(*sorted_lists)).items())
    assert [*merge_skip(sorted_lists, threshold)] == [
        (v, n) for v, n in counts if n >= threshold
    ]


@pytest.mark.parametrize(
    ("size", "percent", "block"),
    [(4, 85, 300), (5, 80, 10**6), (1, 50, 1_000), (2, 100, 100)],
)
def test_components_and_link_counts_match_brute_force(spark, size, percent, block):
    docs = create_documents_df(spark, rows := generate_near_duplicate_corpus(size))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        options = {"count_links": True, "block_shingles": block}
        result_df = jaccard_components(docs, size, percent / 100, **options)
    assert sorted(result_df.collect()) == brute_force_components(rows, size, percent)


def test_threshold_is_inclusive_and_long_texts_are_compared_in_full(spark):
    def range_text(*bounds):
        return " ".join(map(str, range(*bounds)))

    rows = [
        (1, range_text(23)),
        (2, range_text(20)),
        (3, range_text(100, 123)),
        (4, range_text(100, 119)),
    ]
    prefix = range_text(1_000, 101_000)
    rows += [
        (5, prefix),
        (6, f"{prefix} end"),
        (7, f"{prefix} {range_text(200_000, 220_000)}"),
    ]
    actual = (
        jaccard_components(create_documents_df(spark, rows), 4, 0.85)
        .sort("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [1, 1, 3, 4, 5, 5, 7]


def test_drop_near_duplicates_preserves_columns_and_treats_same_id_as_one_document(
    spark,
):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "id", "size", "component_id"
    )
    deduplicated_rows = drop_near_duplicates(docs).sort("doc_id").collect()
    assert [row.doc_id for row in deduplicated_rows] == [None, 1, 1, 3, 4]
    assert {row[2:] for row in deduplicated_rows} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        statements.SHINGLE_NEAR_DUPLICATES_SQL, sample_dir, "documents"
    )
    assert_tables_equal(queries.shingle_near_duplicates(spark, sample_dir), expected)
