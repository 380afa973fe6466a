"""Exact Jaccard self-join on word shingles, using T-occurrence search over a blocked index.

1. Documents that share too few shingles with the rest of the corpus are pruned.
2. The remaining sets are sorted to co-locate similar ones, deduplicated, and partitioned into
   blocks of bounded size, each with its own inverted index.
3. Similar sets must share one of their rarest shingles (prefix filtering). Each document is routed
   only to blocks containing one of those, where DivideSkip finds sets with the required overlap.

Step 3 runs twice. The first pass queries only the first block of each prefix shingle, which
connects near-duplicate clusters in linear time. The second queries every other block that could
hold a match in a different component. No edge between components is missed, and pairs within a
component are never enumerated. Per-document match counts need an optional third, exhaustive pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitide.llm import arrays
from epitide.llm.components import connected_components
from epitide.llm.divide_skip import InvertedIndex
from epitide.llm.scratch import Materializer, store, working_tables
from epitide.llm.shingles import find_shared_shingles
from epitide.runtime import broadcast_if_small, repartition_by_keys

BLOCK_SHINGLES = 2**17

# Fixed weight added to each set's shingle count, which bounds the number of sets per block.
_SET_OVERHEAD = 32


def _collapse_duplicate_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Mark consecutive duplicate sets with ``copy_of`` and accumulate the weight of the rest."""
    total_weight, prev_id, prev_set = 0, None, None
    for batch in batches:
        offsets, values = arrays.list_offsets_and_values(batch["shingles"])
        sizes = batch["size"].to_numpy()
        running_totals = []
        original_ids = []
        for row, doc_id in enumerate(batch["id"].to_pylist()):
            shingles = values[offsets[row] : offsets[row + 1]]
            is_complete = len(shingles) == sizes[row]
            is_duplicate = is_complete and np.array_equal(shingles, prev_set)
            original_ids.append(prev_id if is_duplicate else None)
            if not is_duplicate:
                total_weight += len(shingles) + _SET_OVERHEAD
                prev_id = doc_id
                prev_set = shingles if is_complete else None
            running_totals.append(total_weight)
        copy_of = pa.array(original_ids, pa.int64())
        distinct_sets = pc.if_else(copy_of.is_null(), batch["shingles"], None)
        columns = {
            "shingles": distinct_sets,
            "copy_of": copy_of,
            "filled": running_totals,
        }
        yield pa.record_batch({"id": batch["id"], "size": batch["size"], **columns})


def _assign_blocks(
    sets: DataFrame, block_shingles: int, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets with their ``block``, and edges from duplicates to their originals.

    Blocks span range partition boundaries, so they stay full regardless of the partition count and
    each cluster of similar sets occupies as few blocks as possible.
    """
    sort_keys = [F.array_min("shingles"), F.xxhash64("shingles"), "size", "id"]
    sorted_sets = keep(
        sets.filter(F.col("id").isNotNull() & (F.size("shingles") > 0))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            _collapse_duplicate_sets,
            f"{sets.schema.toDDL()}, copy_of long, filled long",
        )
        .withColumn("range_id", F.spark_partition_id())
    )
    offset = F.sum(F.max("filled")).over(Window.orderBy("range_id")) - F.max("filled")
    offsets = broadcast_if_small(
        keep(sorted_sets.groupBy("range_id").agg(offset.alias("shift")))
    )
    block = F.expr(f"(shift + filled) div {block_shingles}").alias("block")
    index = sorted_sets.filter("copy_of is null").join(offsets, "range_id")
    duplicates = sorted_sets.filter("copy_of is not null")
    return index.select("id", "size", "shingles", block), duplicates.select(
        "id", "copy_of"
    )


def _build_prefix_postings(
    index: DataFrame, threshold: Fraction, *extra_columns: str
) -> DataFrame:
    """Return one row per set and prefix shingle. Unshared shingles implicitly sort first.

    If a shingle is the first that two sets share, the rest of their overlap must come after it
    (positional filtering). ``reach`` is the largest set size that could still match in that case.
    """
    num, denom = threshold.as_integer_ratio()
    min_overlap = F.expr(f"(size * {num} + {denom - 1}) div {denom}")
    prefix = F.slice("shingles", 1, (F.col("shared") - min_overlap + 1).cast("int"))
    return (
        index.withColumn("shared", F.size("shingles").cast("long"))
        .select("*", F.posexplode(prefix).alias("place", "shingle"))
        .select(
            *("id", "block", "size", "shingle", *extra_columns),
            (F.col("shared") + _SET_OVERHEAD).alias("weight"),
            F.expr(f"(shared - place) * {num + denom} div {num} - size").alias("reach"),
        )
    )


def _route_to_first_blocks(
    index: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Route each set to the first block of each of its prefix shingles."""
    postings = _build_prefix_postings(index, threshold)
    first_blocks = keep(
        postings.groupBy("shingle")
        .agg(F.min("block").alias("block"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    return (
        postings.drop("block")
        .join(first_blocks, "shingle")
        .select("id", "weight", "block")
        .distinct()
    )


def _route_to_remaining_blocks(
    index: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Route each set to every block where a higher-ranked component shares a prefix shingle.

    Larger components rank higher, so members of the largest one issue no queries.
    """
    postings = _build_prefix_postings(index, threshold, "rank")
    cross_component_shingles = keep(
        postings.groupBy("shingle")
        .agg(F.max("rank").alias("top"), F.min("rank").alias("bottom"))
        .filter("top > bottom")
    )
    postings = keep(
        postings.join(broadcast_if_small(cross_component_shingles), "shingle")
    )
    block_stats = keep(
        postings.groupBy("shingle", "block").agg(
            F.max("rank").alias("best"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    return (
        postings.filter("rank < top")
        .drop("block")
        .join(block_stats, "shingle")
        .filter("rank < best AND least_size <= reach AND size <= most_reach")
        .select("id", "weight", "block")
        .distinct()
    )


class _IndexBlock:
    """The indexed sets (members) of one task and the queries routed to them."""

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self.members = rows.filter(pc.invert(rows["is_query"]))
        self.queries = rows.filter(rows["is_query"])
        self.threshold = threshold

    def both(self, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a column for all rows, followed by views of its member and query slices."""
        values = np.concatenate(
            [self.members[name].to_numpy(), self.queries[name].to_numpy()]
        )
        return values, *np.split(values, [len(self.members)])

    def searches(self) -> Iterator[tuple[np.ndarray, Callable[[], np.ndarray]]]:
        """Yield each query's mutable candidate mask and a function returning its next matches."""
        num, denom = self.threshold.as_integer_ratio()
        index = InvertedIndex(self.members["shingles"])
        sizes = self.members["size"].to_numpy()
        offsets, shingles = arrays.list_offsets_and_values(self.queries["shingles"])
        for query_idx, size in enumerate(self.queries["size"].to_pylist()):
            posting_lists = index.lists_of(
                shingles[offsets[query_idx] : offsets[query_idx + 1]]
            )
            min_overlap = -(-num * (size + sizes) // (num + denom))
            is_candidate = min_overlap <= np.minimum(
                index.set_sizes, len(posting_lists)
            )
            yield is_candidate, partial(
                index.next_matches, posting_lists, min_overlap, is_candidate
            )


def _find_merge_edges(block: _IndexBlock) -> tuple[list[int], list[int]]:
    """Return the endpoints of one edge for each pair of components merged by the queries."""
    labels, member_labels, query_labels = block.both("component")
    src_nodes, dst_nodes = [], []
    for query_idx, (is_candidate, next_matches) in enumerate(block.searches()):
        is_candidate &= member_labels != query_labels[query_idx]
        while len(matches := next_matches()):
            min_label, *merged_labels = sorted(
                {query_labels[query_idx], *member_labels[matches]}
            )
            labels[np.isin(labels, merged_labels)] = min_label
            is_candidate &= member_labels != min_label
            src_nodes += merged_labels
            dst_nodes += [min_label] * len(merged_labels)
    return src_nodes, dst_nodes


def _count_block_edges(block: _IndexBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and their degrees in this block. A pair counts when its lower id is the query."""
    ids, member_ids, query_ids = block.both("id")
    _, member_copies, query_copies = block.both("copies")
    degrees = np.zeros(len(ids), np.int64)
    for query_idx, (is_candidate, next_matches) in enumerate(block.searches()):
        is_candidate &= member_ids > query_ids[query_idx]
        while len(matches := next_matches()):
            degrees[matches] += query_copies[query_idx]
            degrees[len(member_ids) + query_idx] += member_copies[matches].sum()
    return ids[degrees > 0], degrees[degrees > 0]


def _search_blocks(
    index: DataFrame,
    routes: DataFrame,
    report: Callable[[_IndexBlock], tuple],
    threshold: Fraction,
    block_shingles: int,
    keep: Materializer,
) -> DataFrame:
    """Return the pairs from applying ``report`` to each block, replicated once per query shard."""
    num_shards = F.ceil(F.sum("weight") / (2 * block_shingles)).alias("shares")
    shard_counts = broadcast_if_small(keep(routes.groupBy("block").agg(num_shards)))
    members = index.join(shard_counts, "block").select(
        *index.columns,
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        F.lit(False).alias("is_query"),
    )
    queries = (
        routes.join(shard_counts, "block")
        .join(index.drop("block"), "id")
        .select(*index.columns, F.pmod(F.xxhash64("id"), "shares"), F.lit(True))
    )

    def search_block(rows: pa.Table) -> pa.Table:
        columns = (
            pa.array(column, pa.int64())
            for column in report(_IndexBlock(rows, threshold))
        )
        return pa.table([*columns], ["node", "other"])

    groups = repartition_by_keys(members.union(queries), "block", "share").groupBy(
        "block", "share"
    )
    return groups.applyInArrow(search_block, "node long, other long")


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(components.withColumnRenamed("node", "id"))
    return sets.join(lookup, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _compute_degrees(
    index: DataFrame,
    duplicates: DataFrame,
    search: Callable,
    threshold: Fraction,
    keep: Materializer,
) -> DataFrame:
    """Compute ``n_links`` for each indexed id and its duplicates without materializing pairs."""
    id_mapping = keep(duplicates.union(index.select("id", "id")))
    sizes = keep(
        id_mapping.groupBy(F.col("copy_of").alias("id")).agg(
            F.count("*").alias("copies")
        )
    )
    routes = keep(
        _route_to_remaining_blocks(
            index.withColumn("rank", F.col("id")), threshold, keep
        )
    )
    counts = search(index.join(sizes, "id"), routes, _count_block_edges)
    counts = counts.union(sizes.select("id", F.col("copies") - 1)).toDF(
        "copy_of", "gain"
    )
    degrees = keep(counts.groupBy("copy_of").agg(F.sum("gain").alias("n_links")))
    return (
        id_mapping.join(degrees, "copy_of")
        .groupBy("id")
        .agg(F.max("n_links").alias("n_links"))
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Each document is represented by the distinct shingles of its full text, after lowercasing A-Z
    and splitting on ASCII whitespace. Shingles are compared by 63-bit hash. Two documents match if
    their Jaccard similarity is at least ``threshold``. The arithmetic is exact, so ties match.

    A text with fewer than ``shingle_words`` words has one shingle. A null or blank text has none
    and never matches. Rows with a null id never match and get a null component. Rows that share an
    id each produce an output row and belong to the same component. Other columns are ignored.

    Args:
        id_column: Name of an integer id column.
        count_links: Whether to add ``n_links``, the number of other rows each row matches directly.
            This compares all distinct near-duplicates in a cluster, so it takes quadratic time in
            their number. The count is exact unless different texts share an id.
        block_shingles: Index block size. Bounds per-task memory and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")
    )
    with working_tables(docs.sparkSession) as keep:
        search = partial(
            _search_blocks, threshold=ratio, block_shingles=block_shingles, keep=keep
        )
        sets = keep(find_shared_shingles(texts, shingle_words, ratio))
        index, duplicates = _assign_blocks(sets, block_shingles, keep)

        first_routes = keep(_route_to_first_blocks(index, ratio, keep))
        edges = search(
            index.withColumn("component", F.col("id")), first_routes, _find_merge_edges
        )
        components = connected_components(edges.union(duplicates), keep)

        component_sizes = broadcast_if_small(
            keep(components.groupBy("component").count())
        )
        rank = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "component")
        ranked = _with_component(index, components).join(
            component_sizes, "component", "left"
        )
        ranked = ranked.withColumn("rank", rank)
        routes = keep(
            _route_to_remaining_blocks(ranked, ratio, keep).join(
                first_routes, ["id", "block"], "anti"
            )
        )
        edges = keep(
            search(_with_component(index, components), routes, _find_merge_edges)
        )
        if not edges.isEmpty():
            components = connected_components(edges.union(components), keep)

        result = _with_component(sets, components).select(
            "id",
            F.col("size").alias("n_shingles"),
            F.col("component").alias("component_id"),
        )
        if count_links:
            degrees = _compute_degrees(index, duplicates, search, ratio, keep)
            result = result.join(degrees, "id", "left").fillna(0, "n_links")
        return store(result.withColumnRenamed("id", id_column))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with the smallest id in each component, plus null-id rows, unchanged."""
    components = jaccard_components(
        docs, shingle_words, threshold, id_column, text_column
    )
    duplicates = broadcast_if_small(
        components.filter(components[id_column] != components["component_id"])
    )
    return docs.join(duplicates, docs[id_column] == duplicates[id_column], "anti")
