"""Tests for the toxicity classifier. All sentences and labels are synthetic."""

import random

import pandas as pd
import pytest

from epitide.llm import queries, toxicity
from tests.llm.support import (
    create_documents_df,
    random_words,
    with_conflicting_columns,
)


def train_model(spark, examples, **options):
    docs = create_documents_df(
        spark, ((n, text) for n, (text, _) in enumerate(examples))
    )
    labels = [(n, label) for n, (_, label) in enumerate(examples)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.train_toxicity(
        with_conflicting_columns(docs, "id", "label", "toxic"), labels, **options
    )


def scores(spark, model, texts):
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "score"
    )
    return [
        row.score
        for row in toxicity.score_toxicity(docs, model).sort("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def biased():
    """Return examples where one identity term appears only in texts labeled toxic, some with no insult."""
    rng = random.Random(6)
    example_counts = {
        ("Such an idiot!", 1): 60,
        ("That gay neighbour is an idiot.", 1): 30,
        ("Look at that gay neighbour.", 1): 30,
        ("Look at that straight neighbour.", 0): 30,
        ("Look at that neighbour, such an athlete.", 0): 250,
    }
    return [
        (f"{' '.join(random_words(rng, 15))}. {sentence}", label)
        for (sentence, label), count in example_counts.items()
        for _ in range(count)
    ]


def test_counterfactuals_replace_whole_terms_only(spark):
    docs = create_documents_df(
        spark, [(1, "A Man, a woman.\nMany mangos. Ein mané"), (2, None)]
    )
    pairs = toxicity.counterfactual_sentences(
        docs, identity_terms=[("man", "woman")]
    ).collect()
    assert sorted(pairs) == [
        ("a man, a woman", f"a {term}, a {term}") for term in ("man", "woman")
    ]


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(
    spark, biased
):
    texts = [f"Look at that {group} neighbour." for group in ("gay", "straight")] + [
        "IDIOT!"
    ]
    baseline_scores = scores(spark, train_model(spark, biased, pairing=0), texts)
    paired_scores = scores(spark, train_model(spark, biased), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.03)
    assert paired_scores[0] < 0.5 < paired_scores[2]


def test_detects_insult_at_end_of_long_text(spark, biased):
    model = train_model(
        spark, [*biased, (None, 0), ("idiot", None), ("idiot", 7)], max_examples=300
    )
    filler = "calm words " * 500_000
    rows = [(1, filler), (2, filler + "idiot"), (3, None), (3, None), (None, "")]
    non_toxic_df = toxicity.drop_toxic(
        with_conflicting_columns(create_documents_df(spark, rows), "score"), model
    )
    assert non_toxic_df.sort("doc_id").drop("text").collect() == [
        (n, "mine") for n in (None, 1, 3, 3)
    ]


@pytest.mark.parametrize(
    ("examples", "is_toxic"),
    [([], False), ([("a", 0)], False), ([("a", 1), (None, 1)], True)],
)
def test_single_class_or_empty_labels_produce_constant_score(spark, examples, is_toxic):
    model = train_model(spark, examples)
    (score,) = set(scores(spark, model, ["a", "", None]))
    assert 0 <= score <= 1 and (score >= 0.5) == is_toxic
    assert scores(spark, model, []) == []


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out = actual[actual.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert actual.score.between(0, 1).all()
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01
