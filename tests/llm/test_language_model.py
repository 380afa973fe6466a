"""Tests that the sharded trie matches a dictionary-based Kneser-Ney reference model."""

import math
import random
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitide.llm import elias_fano, language_model, ngram_trie, queries
from epitide.llm.language_model import (
    LEXICON_WORD_MAX_BYTES,
    load_language_model,
    score_texts,
    train_language_model,
)
from epitide.llm.ngram_trie import NgramTrie, Smoothing
from epitide.llm.scratch import store
from tests.llm.support import (
    create_documents_df,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, collect_shuffle_metrics

END_TOKEN = ""
HIGH_PRECISION_SMOOTHING = Smoothing(bits=16)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "É é É\xa0x",
    "</s> <s> </S>",
    "w1 " * 30_000,
    "w1 w2",
    "w1 w2",
]
EDGE_CASE_TEXTS += [f"{'x' * (LEXICON_WORD_MAX_BYTES + 1)} " * 50]


class ReferenceModel:
    """Brute-force Kneser-Ney trigram model keyed by words instead of word IDs."""

    def __init__(self, texts):
        self.counts = Counter(
            token for text in texts for token in [*split_words(text), END_TOKEN]
        )
        self.size = self.counts.total() + len(self.counts) + 1
        self.after = defaultdict(Counter)
        for text in texts:
            for prev2, prev1, word in self.trigrams(text):
                self.after[(prev1,)][word] += word not in self.after[prev2, prev1]
                self.after[prev2, prev1][word] += 1

    def trigrams(self, text):
        tokens = [END_TOKEN, END_TOKEN, *split_words(text), END_TOKEN]
        return zip(tokens, tokens[1:], tokens[2:], strict=False)

    def scores(self, text):
        tokens, score = [*split_words(text), END_TOKEN], 0
        for prev2, prev1, word in self.trigrams(text):
            prob = (self.counts[word] + 1) / self.size
            for next_counts in (self.after[(prev1,)], self.after[prev2, prev1]):
                backoff = (
                    HIGH_PRECISION_SMOOTHING.strength
                    + HIGH_PRECISION_SMOOTHING.discount * len(next_counts)
                ) * prob
                discounted_count = max(
                    next_counts[word] - HIGH_PRECISION_SMOOTHING.discount, 0
                )
                prob = (discounted_count + backoff) / (
                    next_counts.total() + HIGH_PRECISION_SMOOTHING.strength
                )
            score += math.log10(prob)
        base_score = sum(
            math.log10((self.counts[token] + 1) / self.size) for token in tokens
        )
        n_known = sum(token in self.counts for token in tokens)
        return (
            len(tokens),
            n_known,
            pytest.approx(base_score),
            pytest.approx(score, abs=2e-4 * len(tokens)),
        )


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**55), min_size=1).map(sorted),
    st.lists(st.integers(0, 50) | st.integers(0, 2**60)),
)
def test_elias_fano_decodes_values_and_finds_successors(values, extra_targets):
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values)))
    targets = values + extra_targets
    indices, is_equal = encoded.successor(np.array(targets))
    assert encoded[np.arange(len(values))].tolist() == values
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_trie_is_compact_and_probabilities_sum_to_one_per_context():
    ids = np.random.default_rng(0).zipf(1.3, (3, 200_000)) % 5_000
    keys, counts = np.unique(ngram_trie.trigram_keys(*ids), return_counts=True)
    encoded_trie = ngram_trie.build_trie(keys, counts, Smoothing())
    assert encoded_trie.size < 4 * len(keys)
    for prev2, prev1 in [(1, 1), (2, 7), (4_999, 4_998)]:
        query_keys = ngram_trie.trigram_keys(prev2, prev1, np.arange(5_000))
        probs = NgramTrie(encoded_trie, Smoothing()).interpolate(
            query_keys, np.full(5_000, 1 / 5_000)
        )
        assert probs.sum() == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize("shift", [20, 40, 58])
def test_distinct_keys_deduplicates_and_sorts_wide_ids(shift):
    keys = ngram_trie.trigram_keys(
        *np.random.default_rng(1).integers(1, 9, (3, 900)) << shift
    )
    distinct, inverse_indices = ngram_trie.distinct_keys(keys)
    assert distinct.tolist() == sorted(set(keys.tolist()))
    assert distinct[inverse_indices].tolist() == keys.tolist()


def test_trie_probabilities_are_independent_of_id_width():
    def compute_probs(ids):
        keys = ngram_trie.trigram_keys(*ids)
        encoded_trie = ngram_trie.build_trie(
            *np.unique(keys[:500], return_counts=True), HIGH_PRECISION_SMOOTHING
        )
        return (
            NgramTrie(encoded_trie, HIGH_PRECISION_SMOOTHING)
            .interpolate(np.unique(keys), 0.01)
            .tolist()
        )

    ids = np.random.default_rng(1).integers(1, 12, (3, 900))
    assert compute_probs(ids << 33) == compute_probs(ids)


@pytest.mark.parametrize(
    ("lexicon_words", "shard_tokens"), [(10_000, 10**6), (40, 2_000)]
)
def test_scores_match_reference_model_for_any_sharding(
    spark, tmp_path, lexicon_words, shard_tokens
):
    rng = random.Random(2)
    model_dir = str(tmp_path / "a model")
    train_texts = [
        " ".join(random_words(rng, rng.randrange(80), 400)) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    eval_texts = train_texts + [" ".join(random_words(rng, 60, 900)) for _ in range(30)]
    options = {
        "smoothing": HIGH_PRECISION_SMOOTHING,
        "lexicon_words": lexicon_words,
        "shard_tokens": shard_tokens,
    }
    train_language_model(
        create_documents_df(spark, enumerate(train_texts)), model_dir, **options
    )

    docs = create_documents_df(
        spark, (((n - 50) * 10**15, text) for n, text in enumerate(eval_texts))
    )
    docs = with_conflicting_columns(docs, "id", "word", "score", "shard")
    actual = sorted(score_texts(docs, load_language_model(spark, model_dir)).collect())
    assert [row[1:] for row in actual] == [
        *map(ReferenceModel(train_texts).scores, eval_texts)
    ]
    assert (len([*Path(model_dir, "tries").iterdir()]) > 15) == (shard_tokens == 2_000)


def test_out_of_lexicon_words_keep_distinct_ngrams(spark):
    train_texts = [
        " ".join(f"w{n}" for n in range(start, start + 300))
        for start in range(0, 270_000, 300)
    ]
    eval_texts = [
        *train_texts[::30],
        " ".join(f"unseen{n}" for n in range(300)),
        "w7 unseen w8 w9",
    ]
    model = train_language_model(
        create_documents_df(spark, enumerate(train_texts)),
        smoothing=HIGH_PRECISION_SMOOTHING,
    )
    actual = sorted(
        score_texts(create_documents_df(spark, enumerate(eval_texts)), model).collect()
    )
    assert [row[1:] for row in actual] == [
        *map(ReferenceModel(train_texts).scores, eval_texts)
    ]
    assert model.word_counts.select("word_id").distinct().count() == 270_000


def test_handles_empty_input_and_duplicate_or_null_ids(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    actual = score_texts(
        create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)]), model
    ).collect()
    assert {row[:4] for row in actual} == {(1, 6, 0, 0.0), (None, 1, 0, 0.0)}
    assert all(-math.inf < row.score < 0 for row in actual)


def test_stored_training_texts_score_the_same_as_explicit_input(spark):
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "w2 w3"),
        (None, "w3 w1"),
        (None, None),
    ]
    eval_rows = [(1, "w1 unseen"), (None, "w2"), (50, "w1 w2 w3"), (51, None)]
    model = train_language_model(
        create_documents_df(spark, train_rows), lexicon_words=2, keep_texts=store
    )
    actual = score_texts(
        create_documents_df(spark, eval_rows), model, with_training=True
    )
    assert_tables_equal(
        actual, score_texts(create_documents_df(spark, train_rows + eval_rows), model)
    )

    loaded_model = load_language_model(spark, model.folder)
    with pytest.raises(ValueError, match="keep_texts"):
        score_texts(
            create_documents_df(spark, eval_rows), loaded_model, with_training=True
        )


def test_query_encodes_each_document_once(spark, tmp_path, monkeypatch):
    def count_and_encode(texts, *args):
        encoded_counts.append(texts.count())
        return original_encode(texts, *args)

    rows = [*((n, f"w{n} w{n % 3}") for n in range(30)), (3, None), (None, "w1")]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    original_encode = language_model._encode
    encoded_counts = []
    monkeypatch.setattr(language_model, "_encode", count_and_encode)
    actual = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert sum(encoded_counts) == len(rows)
    assert {row.held_out for row in actual} == {True, False}
    n_tokens = {row.doc_id: row.n_tokens for row in actual}
    assert n_tokens == dict.fromkeys(range(30), 3) | {3: 4, None: 2}


def test_ngrams_of_single_shard_words_are_shuffled_once(spark, monkeypatch):
    def write_and_measure(*args):
        shuffle_metrics.extend(
            collect_shuffle_metrics(spark, lambda: original_write(*args))
        )

    original_write = language_model._write_tries
    shuffle_metrics = []
    rng = random.Random(4)
    monkeypatch.setattr(language_model, "_write_tries", write_and_measure)
    texts = [" ".join(random_words(rng, 200)) for _ in range(200)] + [
        "often " * 30_000,
        None,
        "",
    ]
    model = train_language_model(
        create_documents_df(spark, enumerate(texts)), shard_tokens=10_000
    )
    (_, aggregation_bytes), (_, trie_build_bytes) = shuffle_metrics
    assert trie_build_bytes < aggregation_bytes / 10

    shards = spark.read.parquet(f"{model.folder}/shards").sort("shard").collect()
    assert [row.shard for row in shards] == [*range(model.layout.first_shards[-1])]
    assert sum(row.ngrams for row in shards) == sum(
        map(len, ReferenceModel(texts).after.values())
    )


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    actual = queries.language_model_scores(spark, sample_dir).toPandas()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    train_docs = [
        doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 7 != 2
    ]
    held_out = actual[actual.held_out]
    assert len(held_out) + len(train_docs) == len(actual) == len(docs)
    assert set(actual.train_tokens) == {
        sum(len(split_words(doc["text"])) + 1 for doc in train_docs)
    }
    assert (held_out.score > held_out.base_score).mean() > 0.9
