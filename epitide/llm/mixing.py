"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement: each document gets an exponential sampling key divided by its quality,
and documents are selected in key order until the target is reached.

The ordering is computed on a narrow projection and reduced to one cutoff key per source. Documents
are then only compared with their source's cutoff, so the texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.llm import arrays
from epitide.llm.prefix_sums import with_exclusive_prefix_sum
from epitide.llm.scratch import store, working_tables
from epitide.operators.relational import join_null_safe, add_row_numbers
from epitide.runtime import broadcast_if_small

MIN_QUALITY = 1e-6

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


def _compute_size_and_quality(texts: pa.StringArray) -> pa.StructArray:
    offsets, data = arrays.binary_offsets_and_bytes(texts)
    non_space = ~_IS_SPACE[data]
    after_boundary = np.concatenate([[True], ~non_space])
    after_boundary[offsets] = True

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    n_non_space = np.diff(offsets) - count_per_text(~non_space)
    n_letters = np.diff(offsets) - count_per_text(~_IS_LETTER[data])
    columns = [
        count_per_text(non_space & after_boundary[:-1]),
        (n_letters / np.maximum(n_non_space, 1)) ** 4,
    ]
    return pa.StructArray.from_arrays(columns, ["size", "quality"])


def with_size_and_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``size`` (word count) and ``quality``, a fallback heuristic score from 0 to 1.

    Quality is the fraction of non-whitespace bytes that are letters, raised to the fourth power.
    Prose scores near 1, while tables and symbol noise score much lower. Both columns are 0 for a
    null or empty text.
    """
    metrics = arrays.map_texts(
        _compute_size_and_quality, "size long, quality double", docs[text_column]
    )
    fields = {name: F.col("size")[name] for name in ("size", "quality")}
    return docs.withColumn("size", metrics).withColumns(fields)


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by name with null last."""
    sources = docs.select(docs[source_column].alias("source")).distinct()
    numbered = add_row_numbers(sources, [F.col("source").asc_nulls_last()], place=[])
    weight = F.lit([float(value) for value in cycle])[(F.col("place") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by splitting the budget by weight and redistributing any excess over a cap.

    Each iteration caps the sources that have reached their limit and collects one row of totals.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Return an exponential variate with rate ``quality``, derived from the id and seed."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) + 0.5
    ) / 2.0**52
    rate = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    return -F.log(uniform) / rate


def _compute_cutoffs(
    doc_keys: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, full epochs and the cutoff key of its partial epoch."""
    with working_tables(doc_keys.sparkSession) as materialize:
        doc_keys = materialize(doc_keys)
        sizes = doc_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
        weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        clamped_weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        sources = materialize(
            join_null_safe(sizes, weights, ["source"], "left").withColumn(
                "weight", clamped_weight
            )
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        plan = _allocate_targets(sources, share, max_epochs).withColumn(
            "epochs", epochs
        )

        remainder = (F.col("target") - F.col("epochs") * F.col("source_size")).alias(
            "rest"
        )
        cumulative = with_exclusive_prefix_sum(
            doc_keys, "size", ["source"], ["key", "size"], materialize
        )
        cutoffs = (
            join_null_safe(
                cumulative,
                broadcast_if_small(plan.select("source", remainder)),
                ["source"],
            )
            .filter(F.col("total_before") + F.col("size") / 2 < F.col("rest"))
            .groupBy("source")
            .agg(F.max("key").alias("last_key"))
        )
        return store(join_null_safe(plan, cutoffs, ["source"], "left"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    quality_column: str = "quality",
) -> DataFrame:
    """Add ``copies`` (how often each row appears in the mix), ``source_size`` and ``target``.

    The document at a source's cutoff is included if it brings the source closer to its target, so
    the error is at most half a document. The random draw depends only on the ids and the seed.

    A null source is treated like any other. A null or negative size counts as 0, and rows with a
    null, NaN or non-positive quality are sampled last. Duplicate rows are all counted; they get the
    same key and are included or excluded together, as are null-id rows with the same quality.
    Existing columns with the output names are overwritten.

    Args:
        weights: The ``weight`` of each ``source``. Sources without a positive weight get no copies.
        share: The size of the mix as a fraction of the total size of all documents.
        max_epochs: Maximum number of copies per document. A capped source's shortfall is
            redistributed among the other sources by weight.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        docs[source_column].alias("source"),
        F.greatest(docs[size_column].cast("long"), F.lit(0)).alias("size"),
        _sampling_key(docs[id_column], docs[quality_column], seed).alias("key"),
    )
    plan = broadcast_if_small(
        _compute_cutoffs(keyed_docs.drop("doc"), weights, share, max_epochs)
    )
    extra_copy = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    doc = (
        F.col("doc")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
        .withField("copies", (F.col("epochs") + extra_copy).cast("int"))
    )
    return (
        join_null_safe(keyed_docs, plan, ["source"])
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def repeat_rows(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row ``copies_column`` times, replacing that column with a 1-based copy index."""
    copies = df[copies_column]
    return df.withColumn(
        copies_column, F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )
