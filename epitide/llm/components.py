"""Connected components, computed so that the graph stays distributed for any component size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitide.llm.scratch import Materializer

EDGES_PER_TASK = 1_000_000


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    root, (left, right) = np.arange(len(nodes)), np.split(node_indices, 2)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[root[is_leaf]]})


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def connected_components(
    edges: DataFrame, keep: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it.

    That smallest node has no row of its own. Each iteration contracts the edges within each
    partition, makes each node's smallest neighbour its parent and rewires the edges to those
    parents. The edge count never increases, and path lengths roughly halve per iteration.

    Args:
        edges: Undirected edges, as non-null integer ``node`` and ``other`` columns.
        keep: Materializes each iteration's results to truncate the lineage.
    """
    contract = partial(_contract_edges, limit=edges_per_task)
    edges = keep(edges.select(F.col("node").cast("long"), F.col("other").cast("long")))
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        star_edges = keep(
            edges.coalesce(num_partitions).mapInArrow(contract, "node long, other long")
        )
        parents = keep(
            star_edges.groupBy("node").agg(F.min("other").alias("component"))
        )
        edges_with_parents = star_edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = F.col("other") == F.col("component")
        if (
            edges_with_parents.filter(
                ~is_parent_edge | F.col("above").isNotNull()
            ).count()
            == 0
        ):
            return parents
        rewired_edges = edges_with_parents.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("component"))
            .alias("node"),
            F.coalesce("above", "other").alias("other"),
        )
        edges = keep(rewired_edges)
