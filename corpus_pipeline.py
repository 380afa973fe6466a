"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitide.llm import mixing, queries
from epitide.llm.exact_dedup import drop_exact_duplicates
from epitide.llm.jaccard_join import drop_near_duplicates
from epitide.llm.scratch import store
from epitide.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``.

    Null text is treated as empty. If no training document is labelled toxic, nothing is dropped.
    """
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster.

    Documents are matched on five-word shingles with a Jaccard similarity threshold of 0.8.
    Rows with no words or a null id never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights of 1, 2, 3, preserving the total size.

    Upsampled documents appear as duplicate rows. Null is treated as a separate source.
    """
    packed_docs = docs.select("doc_id", "source", "text", F.struct("*").alias("doc"))
    mix_plan = queries.plan_source_mix(mixing.with_size_and_quality(packed_docs))
    return mixing.repeat_rows(mix_plan).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null or empty text produces no tokens.
    """
    return queries.round_trip_texts(
        docs, queries.load_multilingual_tokenizer(), "source", "token_ids"
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and rereading it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
