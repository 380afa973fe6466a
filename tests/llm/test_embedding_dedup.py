"""Tests that lattice LSH has high recall against brute force and no false positives."""

import math

import numpy as np
import pytest

from epitide.llm import lattice, queries
from epitide.llm.embedding_dedup import mark_embedding_duplicates
from tests.llm.support import with_conflicting_columns

THRESHOLD = 0.93


def run_dedup(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    df = with_conflicting_columns(df, "id", "vector", "scope", "cell", "kept")
    result_df = mark_embedding_duplicates(
        df, THRESHOLD, label_column="label", **options
    )
    return result_df.sort("vec_id").collect()


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5_000, 8))
    nearest = lattice.nearest_e8_point(points)
    assert len(lattice.E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ lattice.E8_ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("rows", [1_000, 10**9])
def test_tuned_hash_tables_maintain_recall_as_row_count_grows(rows):
    rng = np.random.default_rng(1)
    hash_family = lattice.LatticeHash.tuned(THRESHOLD, 0.99, rows)
    vectors = normalize(rng.normal(size=(1_000, 64)))

    def collision_rate(other_vectors):
        collisions = [
            (
                hash_family.cells(vectors, table)[:, :1]
                == hash_family.cells(other_vectors, table)
            ).any(axis=1)
            for table in range(hash_family.tables)
        ]
        return np.any(collisions, axis=0).mean()

    assert collision_rate(rotate_vectors(rng, vectors, THRESHOLD)) > 0.97
    assert collision_rate(rotate_vectors(rng, vectors, 0)) < 0.01


def test_recall_against_brute_force_near_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(400, 32)))
    loose_cluster = rotate_vectors(
        rng, np.tile(normalize(rng.normal(size=32)), (200, 1)), 0.962
    )
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors, 0.931),
            rotate_vectors(rng, base_vectors, 0.929),
            loose_cluster,
        ]
    )
    expected_links = (vectors @ vectors.T >= THRESHOLD).sum(axis=1) - 1
    rows = [(n, (vector * (n + 1)).tolist(), 0) for n, vector in enumerate(vectors)]
    actual_links = np.array([row.n_links for row in run_dedup(spark, rows)])
    assert (actual_links <= expected_links).all()
    assert (
        actual_links.sum() > 0.97 * expected_links.sum()
        and actual_links[:800].sum() > 0.97 * 800
    )


def test_dense_clusters_and_chains_form_components_with_exact_link_counts(spark):
    rng = np.random.default_rng(3)
    cluster = rotate_vectors(rng, np.tile(np.eye(16)[5], (300, 1)), 0.999).tolist()
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0.0] * 14] for step in range(8)]
    rows = [
        (n, vector, 1)
        for n, vector in enumerate([*chain, *cluster, *cluster[:1] * 100])
    ]
    actual = [row[1:] for row in run_dedup(spark, rows, bundle_size=32)]
    assert actual[:8] == [(1, 0, True), *[(2, 0, False)] * 6, (1, 0, False)]
    assert actual[8:] == [(399, 8, True), *[(399, 8, False)] * 399]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    linked_rows = [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
    ]
    actual = run_dedup(spark, rows + linked_rows)
    assert set(actual[:-3]) == {(vec_id, 0, vec_id, True) for vec_id, _, _ in rows}
    assert actual[-3:] == [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, []) == []


def test_query_returns_one_row_per_vector(spark, small_dir):
    result_df = queries.embedding_near_duplicates(spark, small_dir)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        result_df.count()
        == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    )
