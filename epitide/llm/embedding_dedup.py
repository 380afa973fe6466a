"""Find near-duplicate embeddings with E8 lattice LSH and verify matches by cosine similarity.

1. Identical vectors are deduplicated into a single point, weighted by their count.
2. Vectors in the same cell that match a common leader are grouped into bundles of bounded size.
3. Each bundle is indexed under its members' cells and probes the neighbouring cells. Bundles that
   collide and whose sign sketches are close in Hamming distance become candidate pairs.
4. Each candidate pair is verified with one matrix product. This yields per-member match counts
   and a single edge between the bundles, so dense clusters are never expanded into all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.llm import arrays
from epitide.llm.components import connected_components
from epitide.llm.lattice import LatticeHash
from epitide.llm.scratch import Materializer, store, working_tables
from epitide.runtime import repartition_by_keys

BUNDLE_SIZE = 1024

_SKETCH_BITS = 128
_VECTOR_BATCH_SIZE = 4096


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64, scaling them first to avoid overflow and underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _batch_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, normalized matrix) for bounded batches of same-dimension vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for rows in np.array_split(
            indices, math.ceil(len(indices) / _VECTOR_BATCH_SIZE)
        ):
            yield rows, _l2_normalize(
                vectors.take(rows).flatten().to_numpy().reshape(-1, dim)
            )


def _coarse_cell(vector: Column, threshold: float, seed: int) -> Column:
    """Hash each vector to a single-block cell, wide enough for most of a near-duplicate cluster."""
    hasher = LatticeHash(threshold, seed=seed)

    def compute_coarse_cells(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            cells = np.empty(len(vectors), np.int64)
            for rows, normalized in _batch_by_dimension(vectors):
                cells[rows] = hasher.cells(normalized, 0)[:, 0]
            yield pa.array(cells)

    return arrays.map_batches(compute_coarse_cells, "long", vector)


def _assign_bundle_leaders(
    batch: pa.RecordBatch, threshold: float, bundle_size: int
) -> np.ndarray:
    """Return the index of each sorted row's bundle leader, a matching row in the same cell."""
    boundaries = [
        arrays.run_offsets(batch["scope"].dictionary_encode().indices.to_numpy()),
        arrays.run_offsets(batch["cell"].to_numpy()),
        np.arange(0, len(batch), bundle_size),
    ]
    offsets, values = arrays.list_offsets_and_values(batch["vector"])
    leaders = np.arange(len(batch))
    for start, end in pairwise(arrays.distinct(np.concatenate(boundaries)).tolist()):
        if end - start == 1:
            continue
        normalized = _l2_normalize(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        is_match = normalized @ normalized.T >= threshold
        unassigned = np.ones(end - start, bool)
        for row in np.flatnonzero(is_match.sum(axis=1) > 1):
            if unassigned[row]:
                leaders[start:end][unassigned & is_match[row]] = start + row
                unassigned &= ~is_match[row]
    return leaders


def _distinct_cells_per_bundle(
    cells: np.ndarray, bundle_ids: np.ndarray
) -> pa.ListArray:
    keys, codes = np.unique(cells.ravel(), return_inverse=True)
    pairs = arrays.distinct(np.repeat(bundle_ids, cells[0].size) << 32 | codes)
    return arrays.list_array(arrays.run_offsets(pairs >> 32), keys[pairs & 0xFFFFFFFF])


def _hash_bundles(
    vectors: pa.ListArray, offsets: np.ndarray, hasher: LatticeHash
) -> dict:
    """Return each bundle's cells, its first member's sketch and the Hamming radius around it."""
    cells = np.empty((len(vectors), hasher.tables, 1 + hasher.probes), np.int64)
    signs = np.empty((len(vectors), _SKETCH_BITS), bool)
    for rows, normalized in _batch_by_dimension(vectors):
        planes = np.random.default_rng([hasher.seed, 2]).normal(
            size=(normalized.shape[1], _SKETCH_BITS)
        )
        signs[rows] = normalized @ planes > 0
        for table in range(hasher.tables):
            cells[rows, table] = hasher.cells(normalized, table)
    bundle_ids = arrays.lengths_to_parent_indices(np.diff(offsets))
    first_signs = signs[offsets[:-1]]
    sketches = np.packbits(first_signs, axis=1).view(np.int64)
    return {
        "homes": _distinct_cells_per_bundle(cells[:, :, 0], bundle_ids),
        "probes": _distinct_cells_per_bundle(cells, bundle_ids),
        "sketch_low": sketches[:, 0],
        "sketch_high": sketches[:, 1],
        "radius": np.maximum.reduceat(
            (signs != first_signs[bundle_ids]).sum(axis=1), offsets[:-1]
        ),
    }


def _build_bundles(
    points: DataFrame, hasher: LatticeHash, threshold: float, bundle_size: int
) -> DataFrame:
    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaders = _assign_bundle_leaders(batch, threshold, bundle_size)
            order = np.argsort(leaders, kind="stable")
            offsets, members = arrays.run_offsets(leaders[order]), batch.take(order)
            lists = {
                f"{name}s": arrays.list_array(offsets, members[name])
                for name in ("point", "id", "weight", "vector")
            }
            hashes = _hash_bundles(members["vector"], offsets, hasher)
            yield pa.record_batch(
                {"scope": members["scope"].take(offsets[:-1]), **lists, **hashes}
            )

    schema = (
        "scope string, points array<long>, ids array<long>, weights array<long>,"
        f" vectors array<{points.schema['vector'].dataType.simpleString()}>,"
        " homes array<long>, probes array<long>, sketch_low long, sketch_high long, radius long"
    )
    return (
        points.select("scope", "cell", "point", "id", "weight", "vector")
        .repartitionByRange("scope", "cell", "id", "point")
        .sortWithinPartitions("scope", "cell", "id", "point")
        .mapInArrow(bundle_partition, schema)
        .withColumn("bundle", F.col("points")[0])
    )


def _find_candidate_pairs(bundles: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct bundle pairs that collide in a cell, without shuffling the vectors."""

    def explode_cells(cells_column: str, alias: str) -> DataFrame:
        exploded = bundles.withColumn("cell", F.explode(cells_column))
        cell = F.xxhash64("scope", "cell").alias("cell")
        return exploded.select(
            cell, "bundle", "sketch_low", "sketch_high", "radius"
        ).alias(alias)

    # About 1 in 100,000 vector pairs at the threshold exceed this Hamming distance.
    p_flip = math.acos(threshold) / math.pi
    max_distance = _SKETCH_BITS * p_flip + 5 * math.sqrt(
        _SKETCH_BITS * p_flip * (1 - p_flip)
    )
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))
        for name in ("sketch_low", "sketch_high")
    )
    endpoints = ("a.bundle", "b.bundle")
    return (
        explode_cells("probes", "a")
        .join(explode_cells("homes", "b"), "cell")
        .filter("a.bundle != b.bundle")
        .filter(
            hamming_distance - F.col("a.radius") - F.col("b.radius") <= max_distance
        )
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
        )
        .distinct()
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield one edge per matching bundle pair, with the match count of each point in the pair."""

    def unpack_bundle(
        bundle: pa.StructScalar,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points, weights = (
            bundle[name].values.to_numpy() for name in ("points", "weights")
        )
        values = bundle["vectors"].values.flatten().to_numpy()
        return points, weights, _l2_normalize(values.reshape(len(points), -1))

    for batch in batches:
        edges = []
        for left, right in zip(batch["left"], batch["right"], strict=True):
            left_points, left_weights, left_vectors = unpack_bundle(left)
            right_points, right_weights, right_vectors = unpack_bundle(right)
            is_match = left_vectors @ right_vectors.T >= threshold
            src, dst = left_points[0], right_points[0]
            if src == dst:
                is_match = np.triu(is_match, 1)
            if is_match.any():
                match_counts = np.append(
                    is_match @ right_weights, left_weights @ is_match
                )
                all_points = np.append(left_points, right_points)
                edges.append(
                    {
                        "node": src,
                        "other": dst,
                        "point": all_points,
                        "gain": match_counts,
                    }
                )
        if edges:
            yield pa.RecordBatch.from_pylist(edges)


def _cluster_points(
    bundles: DataFrame, threshold: float, keep: Materializer
) -> DataFrame:
    """Return each point's ``component_id`` and weighted matches with other points (``gained``)."""
    self_pairs = bundles.filter(F.size("points") > 1).select("bundle", "bundle")
    pairs = keep(_find_candidate_pairs(bundles, threshold).union(self_pairs))
    payloads = bundles.select(
        "bundle", F.struct("scope", "points", "weights", "vectors")
    )
    with_left = pairs.join(payloads.toDF("node", "left"), "node")
    edges = keep(
        repartition_by_keys(with_left, "other")
        .join(payloads.toDF("other", "right"), "other")
        .filter(F.col("left.scope") == F.col("right.scope"))
        .mapInArrow(
            partial(_verify_candidate_pairs, threshold=threshold),
            "node long, other long, point array<long>, gain array<long>",
        )
    )
    match_counts = edges.select(F.inline(F.arrays_zip("point", "gain")))

    components = connected_components(edges, keep).withColumnRenamed("node", "bundle")
    assignments = keep(
        bundles.join(components, "bundle", "left").select(
            "points",
            F.array_min("ids").alias("id"),
            F.coalesce("component", "bundle").alias("component"),
        )
    )
    component_ids = keep(
        assignments.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    return (
        assignments.join(component_ids, "component")
        .select(F.explode("points").alias("point"), "component_id")
        .join(
            match_counts.groupBy("point").agg(F.sum("gain").alias("gained")),
            "point",
            "left",
        )
    )


def mark_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    recall: float = 0.995,
    bundle_size: int = BUNDLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Two vectors match if LSH selects them as candidates and their cosine similarity, computed in
    double precision, is at least the threshold. ``n_links`` counts a row's direct matches.
    ``component_id`` is the smallest id in its connected component; the row with that id is kept.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, never match.
    Neither do rows with a null label or id. All such rows are kept. Vectors of different dimensions
    never match. Duplicate rows match each other. Other columns are ignored.

    Args:
        id_column: Name of an integer id column.
        label_column: If set, only vectors with the same label are compared.
        recall: Probability of finding a pair exactly at the threshold. Recall is higher for more
            similar pairs.
        bundle_size: Maximum vectors per bundle, which bounds the matrix a task holds in memory.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    vector = embeddings[vector_column]
    vec_id = embeddings[id_column].cast("long")
    label = embeddings[label_column].cast("string") if label_column else F.lit("")
    scope = F.concat(F.size(vector).cast("string"), F.lit(":"), label)
    is_valid = (
        vec_id.isNotNull()
        & scope.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(salt), scope, vector).alias(salt) for salt in ("low", "high")
    )
    fingerprinted = embeddings.select(
        vec_id.alias("id"),
        F.when(is_valid, F.struct(*hashes)).alias("fingerprint"),
        scope.alias("scope"),
        vector.alias("vector"),
    )
    first_values = (F.first(name).alias(name) for name in ("scope", "vector"))
    with working_tables(embeddings.sparkSession) as keep:
        points = keep(
            fingerprinted.filter("fingerprint is not null")
            .groupBy("fingerprint")
            .agg(F.min("id").alias("id"), F.count("*").alias("weight"), *first_values)
            .withColumn("cell", _coarse_cell(F.col("vector"), threshold, seed))
            .withColumn("point", F.monotonically_increasing_id())
        )
        max_scope_size = (
            points.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
        )
        hasher = LatticeHash.tuned(threshold, recall, max_scope_size, seed=seed)
        bundles = keep(_build_bundles(points, hasher, threshold, bundle_size))
        n_links = F.col("weight") - 1 + F.coalesce("gained", F.lit(0))
        matched = keep(
            points.join(_cluster_points(bundles, threshold, keep), "point")
            .select("fingerprint", n_links.alias("n_links"), "component_id")
            .filter("n_links > 0")
        )
        component_id = F.coalesce("component_id", "id")
        return store(
            fingerprinted.join(matched, "fingerprint", "left").select(
                F.col("id").alias(id_column),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )
