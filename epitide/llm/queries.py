"""Run each corpus operator on a full table in a data directory, returning a compact, verifiable result.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epitide.llm import bpe, mixing, warc
from epitide.llm.embedding_dedup import mark_embedding_duplicates
from epitide.llm.exact_dedup import comparison_key, mark_exact_duplicates
from epitide.llm.jaccard_join import jaccard_components
from epitide.llm.language_model import score_texts, train_language_model
from epitide.llm.scratch import store, working_tables
from epitide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from epitide.runtime import new_temp_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level BPE tokenizer, by default from ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.tokenizer_from_ranks(bpe.read_ranks(Path(directory, RANK_FILE)))


def round_trip_texts(
    docs: DataFrame, tokenizer: Tokenizer, *extra_columns: str
) -> DataFrame:
    """Encode and decode each text, and return digests of its token ids and decoded bytes.

    ``covered_chars`` is the end offset of the last token.

    Args:
        extra_columns: Additional input columns or encoder outputs to include in the result.
    """
    outputs = [
        "packed_ids",
        "token_ends",
        "decoded_bytes",
        *sorted(bpe.OUTPUT_TYPES.keys() & extra_columns),
    ]
    return bpe.encode(docs, tokenizer, outputs=list(dict.fromkeys(outputs))).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0)).alias(
            "covered_chars"
        ),
        *extra_columns,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests for verifying a lossless round trip."""
    return round_trip_texts(
        _read_table(spark, data_dir, "documents"),
        load_multilingual_tokenizer(tokenizer_dir),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 7)
    with working_tables(spark) as materialize:
        model = train_language_model(docs.filter(~is_held_out), keep_texts=materialize)
        scores = score_texts(docs.filter(is_held_out), model, with_training=True)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.93."""
    return mark_embedding_duplicates(
        _read_table(spark, data_dir, "embeddings"), 0.93, label_column="label"
    )


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        _read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, then read them back as a page index."""
    output_dir = archive_dir or new_temp_path(spark, "archives")
    warc.write_pages(_read_table(spark, data_dir, "pages"), output_dir)
    return warc.index_pages(spark, output_dir)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    marked = mark_exact_duplicates(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(comparison_key(F.col("text")), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Run :func:`~epitide.llm.mixing.plan_mix` with round-robin source weights of 1, 2 and 3.

    ``docs`` must already have the ``size`` and ``quality`` columns.
    """
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS, "source")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs_with_metrics = mixing.with_size_and_quality(
        _read_table(spark, data_dir, "documents")
    )
    mix_plan = plan_source_mix(
        store(docs_with_metrics.select("doc_id", "source", "size", "quality"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels from four of five folds."""
    labels = _read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return train_toxicity(_read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag the fold that was held out from training."""
    scored = score_toxicity(
        _read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )
