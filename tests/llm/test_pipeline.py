"""Tests for each stage of the corpus pipeline, using a synthetic corpus."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epitide.llm.scratch import store
from tests.llm.support import random_words, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string"
TOXIC, COPY, NEAR_COPY = range(100, 130), 200, 201


def write_corpus(spark, data_dir, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_chars", F.length("text"))
    conflicting_df = with_conflicting_columns(
        docs, "score", "kept", "component_id", "size", "copies", "token_ids"
    )
    conflicting_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.select(
        "doc_id", F.col("doc_id").isin(*TOXIC).cast("int").alias("toxic")
    )
    labels.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_outputs_expected_documents_and_preserves_columns(spark, tmp_path):
    rng = random.Random(8)
    texts = {
        n: " ".join(random_words(rng, 99) + ["idiot" if n in TOXIC else "fine"])
        for n in range(130)
    }
    texts |= {COPY: texts[0].upper(), NEAR_COPY: texts[1] + " more", 202: None, 203: ""}
    rows = [(n, text, None, "a" if n % 2 else None) for n, text in texts.items()]
    docs = write_corpus(spark, tmp_path, [*rows, rows[5], (None, "no id", None, "a")])

    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes and set(docs.first()[5:]) == {"mine"}
        docs = store(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id for row in docs.collect()
        )

    assert ids_by_stage["toxicity"] == sorted(
        [*range(-1, 100), 5, COPY, NEAR_COPY, 202, 203]
    )
    assert ids_by_stage["exact_dedup"] == [-1, *range(1, 100), COPY, NEAR_COPY, 203]
    assert ids_by_stage["ngram_jaccard_join"] == [-1, *range(1, 100), COPY, 203]
    source_counts = [
        sum(n % 2 == parity for n in ids_by_stage["source_mixing"] if 0 < n <= COPY)
        for parity in (1, 0)
    ]
    assert source_counts == pytest.approx([100 / 3, 200 / 3], abs=1)
    assert ids_by_stage["byte_level_bpe"] == ids_by_stage["source_mixing"]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
