"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

Documents are grouped by their leading bytes. Each group is then split on the next chunk of bytes
(the radix digit) until it has one member or its texts are exhausted. Equality is therefore decided
by comparing bytes, never hashes. Chunks grow at each level, so a 1 MB text takes five levels.

Each split is an aggregation with a map-side combine, followed by a join that supports Spark's skew
handling. No task has to hold an entire duplicate group, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.llm import arrays
from epitide.llm.scratch import Materializer, store, working_tables
from epitide.runtime import broadcast_if_small

FIRST_CHUNK_BYTES = 32
CHUNK_GROWTH_FACTOR = 16
MAX_CHUNK_BYTES = 2 * 1024**2


def _lower_ascii(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pc.ascii_lower(batch.cast(pa.binary()).view(pa.string())).view(
            pa.binary()
        )


def comparison_key(text: Column, fold_case: bool = True) -> Column:
    """Return the text as UTF-8 bytes, with null as empty and A-Z lowercased if ``fold_case``."""
    data = F.coalesce(text.cast("binary"), F.lit(b""))
    return arrays.map_batches(_lower_ascii, "binary", data) if fold_case else data


def _chunk_key(text: Column, offset: int, width: int, fold_case: bool) -> Column:
    return comparison_key(
        F.substring(text.cast("binary"), offset + 1, width), fold_case
    )


def _prefix_key(text: Column, width: int, fold_case: bool) -> Column:
    """Return the first chunk, one character per byte. It is small enough to case-fold in the JVM."""
    data = F.substring(comparison_key(text, fold_case=False), 1, width)
    prefix = F.decode(data, "ISO-8859-1")
    return (
        F.translate(prefix, ascii_uppercase, ascii_lowercase) if fold_case else prefix
    )


def _split_groups(members: DataFrame, keep: Materializer) -> DataFrame:
    """Split each ``group`` by ``digit``, keying each new group by the row it would retain."""
    survivor = F.max(F.struct("id", "row"))
    groups = keep(
        members.groupBy("group", "digit").agg(
            survivor.alias("last"), F.count("*").alias("group_size")
        )
    )
    return keep(
        members.join(groups, ["group", "digit"]).select(
            "row",
            "id",
            F.col("last.row").alias("group"),
            F.col("last.id").alias("keep_id"),
            "group_size",
            F.length("digit").alias("digit_bytes"),
        )
    )


def _refine_groups(texts: DataFrame, offset: int, fold_case: bool) -> DataFrame:
    """Split groups that share their first ``offset`` bytes until each holds identical texts."""
    resolved, pending, width = [], texts, offset
    with working_tables(texts.sparkSession) as keep:
        while True:
            width = min(width * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
            chunk = _chunk_key(F.col("text"), offset, width, fold_case).alias("digit")
            if resolved:
                long_texts = texts.filter(F.col("text_bytes") >= offset)
                chunks = long_texts.select("row", chunk).join(
                    broadcast_if_small(pending), "row"
                )
            else:
                chunks = texts.select("row", "id", "group", chunk)
            subgroups = _split_groups(keep(chunks), keep)
            needs_split = (F.col("group_size") > 1) & (F.col("digit_bytes") == width)
            resolved.append(subgroups.filter(~needs_split))
            pending = subgroups.filter(needs_split).select("row", "id", "group")
            if pending.isEmpty():
                return store(reduce(DataFrame.unionByName, resolved))
            offset += width


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fold_case: bool = True,
    first_chunk_bytes: int = FIRST_CHUNK_BYTES,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` columns, keeping the largest id for each text.

    Null text is treated as empty, and null ids sort lowest. Duplicate rows all count towards the
    group size, and exactly one row per group is kept. Existing columns with the same names as the
    added columns are overwritten.

    Args:
        fold_case: Whether to ignore ASCII case. Non-ASCII letters are always case-sensitive.
        first_chunk_bytes: Prefix length in bytes. Only the prefix of a text is shuffled, unless
            another text shares it.
    """
    prefix = _prefix_key(docs[text_column], first_chunk_bytes, fold_case).alias("head")
    shared_prefixes = broadcast_if_small(
        store(
            docs.select(prefix)
            .groupBy("head")
            .count()
            .filter("count > 1")
            .select("head")
        )
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), prefix)
    unique_docs = keyed_docs.join(shared_prefixes, "head", "anti")
    candidates = store(
        keyed_docs.join(shared_prefixes, "head", "semi").withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "text_bytes": F.octet_length(F.col("doc")[text_column]),
            }
        )
    )
    doc_id = F.col("doc")[id_column]
    text = F.col("doc")[text_column]
    texts = candidates.select(
        "row",
        doc_id.alias("id"),
        F.col("head").alias("group"),
        text.alias("text"),
        "text_bytes",
    )
    groups = broadcast_if_small(_refine_groups(texts, first_chunk_bytes, fold_case))

    def annotate(
        df: DataFrame, keep_id: Column, size: Column, kept: Column
    ) -> DataFrame:
        doc = (
            F.col("doc")
            .withField("keep_id", keep_id)
            .withField("group_size", size.cast("long"))
        )
        return df.select(doc.withField("kept", kept).alias("doc")).select("doc.*")

    is_kept = F.col("row") == F.col("group")
    return annotate(unique_docs, doc_id, F.lit(1), F.lit(True)).union(
        annotate(
            candidates.join(groups, "row"),
            F.col("keep_id"),
            F.col("group_size"),
            is_kept,
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fold_case: bool = True,
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with their columns unchanged."""
    other_columns = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != text_column)
    )
    packed = docs.select(
        docs[id_column].alias("id"),
        docs[text_column].alias("text"),
        other_columns.alias("others"),
    )
    deduplicated = mark_exact_duplicates(packed, "id", "text", fold_case).filter("kept")
    return deduplicated.select(
        *(
            (F.col("text") if name == text_column else F.col("others")[name]).alias(
                name
            )
            for name in docs.columns
        )
    )
