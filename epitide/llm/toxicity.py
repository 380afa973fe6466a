"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a sparse logistic regression on binary word and stem features. Its weights are
constrained to be non-negative, so padding an insult with benign text cannot lower its score.

In labelled data, some groups tend to appear mostly in abusive text, so a naive classifier flags
every mention of them. To mitigate this bias, each labelled sentence containing an identity term is
paired with copies that mention the other groups instead, and the squared difference of their logits
is added to the loss (counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitide.llm import arrays
from epitide.llm.scratch import working_tables
from epitide.runtime import broadcast_if_small

STEM_LENGTHS = (3, 4, 5, 6, 7)

# A feature is a candidate if its G statistic is significant at the 1% level. The prior on its weight
# widens as G grows, and has a standard deviation of 1 at the 0.1% significance level.
MIN_G_STATISTIC = 6.63
REFERENCE_G_STATISTIC = 10.83

# Terms for identity groups. Terms within the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("straight", "heterosexual", "gay", "lesbian", "bisexual", "queer", "transgender"),
    ("white", "black", "asian", "african", "european", "arab", "latino", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "turkish",
        "nigerian",
    ),
    ("man", "woman", "boy", "girl", "person"),
    ("men", "women", "boys", "girls", "people", "immigrants", "refugees"),
    ("young", "elderly", "deaf", "blind", "disabled", "autistic"),
    (
        "cristianos",
        "musulmanes",
        "judíos",
        "hombres",
        "mujeres",
        "inmigrantes",
        "gitanos",
    ),
    ("chrétiens", "musulmans", "juifs", "hommes", "femmes", "immigrés", "homosexuels"),
    ("christen", "muslime", "juden", "männer", "frauen", "ausländer", "schwule"),
)


def _extract_features(
    texts: pa.StringArray,
) -> tuple[arrays.TokenizedTexts, np.ndarray, pa.StringArray]:
    """Tokenize a block and return its words, plus parallel arrays of word codes and feature names.

    A word's features are its alphanumeric runs, suffixed with ``$``, and their prefix stems.
    """
    words = arrays.split_words(texts)
    cleaned = pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM\pN]+", " ")
    runs = arrays.split_words(pc.utf8_lower(cleaned))
    word_codes = arrays.lengths_to_parent_indices(runs.per_text)
    terms = runs.vocabulary.take(runs.codes)
    lengths = pc.utf8_length(terms).to_numpy()
    codes = [word_codes]
    names = [pc.binary_join_element_wise(terms, "$", "")]
    for length in STEM_LENGTHS:
        codes.append(word_codes[lengths >= length])
        names.append(
            pc.utf8_slice_codeunits(terms.filter(lengths >= length), 0, length)
        )
    return words, np.concatenate(codes), pa.concat_arrays(names)


def _distinct_text_features(
    words: arrays.TokenizedTexts, codes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs, sorted by text index."""
    feature_counts = np.bincount(codes, minlength=len(words.vocabulary))
    features_by_word = arrays.list_array(
        arrays.lengths_to_offsets(feature_counts), features[np.argsort(codes)]
    )
    token_features = features_by_word.take(words.codes).flatten().to_numpy()
    rows = np.repeat(
        arrays.lengths_to_parent_indices(words.per_text), feature_counts[words.codes]
    )
    pairs = arrays.distinct(rows << 32 | token_features)
    return pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int32)


def _lookup_feature_indices(
    texts: pa.StringArray, known: pa.StringArray
) -> pa.ListArray:
    """Return each text's features as indices into the ``known`` feature vocabulary."""
    words, codes, names = _extract_features(texts)
    indices = pc.index_in(names, known).fill_null(-1).to_numpy()
    rows, features = _distinct_text_features(
        words, codes[indices >= 0], indices[indices >= 0]
    )
    return arrays.list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), features)


class _SparseDesignMatrix:
    """A sparse binary matrix built from one list of column indices per row."""

    def __init__(self, column_indices: pa.Array | pa.ChunkedArray, width: int) -> None:
        offsets, self.columns = arrays.list_offsets_and_values(column_indices)
        self.rows = arrays.lengths_to_parent_indices(np.diff(offsets))
        self.height = len(column_indices)
        self.width = width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.height)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.width)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model. A text's logit is the bias plus the weights of its features."""

    weights: dict[str, float]
    bias: float

    def probability(self, text: Column) -> Column:
        """Return the probability that each full text is toxic. Null or empty texts use only the bias."""
        feature_names = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def score(texts: pa.StringArray) -> pa.Array:
            design = _SparseDesignMatrix(
                _lookup_feature_indices(texts, feature_names), len(feature_names)
            )
            return pa.array(_sigmoid(bias + design.times(weights)))

        return arrays.map_texts(score, "double", text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, count the total and toxic texts that contain each feature."""
    for batch in batches:
        for block, texts in arrays.iter_text_blocks(batch["text"]):
            words, codes, names = _extract_features(texts)
            encoded = names.dictionary_encode()
            rows, features = _distinct_text_features(
                words, codes, encoded.indices.to_numpy()
            )
            toxic_features = features[batch["label"].to_numpy()[block][rows] == 1]
            counts = [
                np.bincount(x, minlength=len(encoded.dictionary))
                for x in (features, toxic_features)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["feature", "texts", "toxic"]
            )


def _select_features(examples: DataFrame, max_features: int) -> pa.Table:
    """Select the features most indicative of toxicity, ranked by G statistic (log-likelihood ratio)."""
    total, total_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    def log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
        terms = (
            F.when(n > 0, n * F.log(n / n_texts)).otherwise(0.0)
            for n in (n_toxic, n_texts - n_toxic)
        )
        return sum(terms)

    n_toxic, n_texts = F.sum("toxic"), F.sum("texts")
    split_log_likelihood = log_likelihood(n_toxic, n_texts) + log_likelihood(
        total_toxic - n_toxic, total - n_texts
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(total_toxic), F.lit(total))
    )
    return (
        examples.mapInArrow(_count_features, "feature string, texts long, toxic long")
        .groupBy("feature")
        .agg(
            F.when(n_toxic * total > n_texts * total_toxic, g_statistic).alias(
                "evidence"
            )
        )
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )


def counterfactual_sentences(
    docs: DataFrame,
    text_column: str = "text",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> DataFrame:
    """Pair each lowercased ``sentence`` containing an identity term with its ``swapped`` variants."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    substitute_map = F.create_map(
        *(F.lit(part) for entry in substitutes.items() for part in entry)
    )
    lookbehind = r"(?<![\p{L}\p{N}])"
    lookahead = r"(?![\p{L}\p{N}])"
    any_term_pattern = F.lit(
        f"{lookbehind}(?:{'|'.join(map(re.escape, substitutes))}){lookahead}"
    )
    sentences = F.explode(F.split(F.lower(docs[text_column]), r"[.!?\n]+"))
    terms = F.explode(
        F.array_distinct(F.regexp_extract_all("sentence", any_term_pattern, 0))
    )
    term_pattern = F.concat(F.lit(lookbehind + r"\Q"), "term", F.lit(r"\E" + lookahead))
    return (
        docs.select(sentences.alias("sentence"))
        .withColumn("term", terms)
        .withColumn("peer", F.explode(substitute_map[F.col("term")]))
        .select(
            "sentence",
            F.regexp_replace("sentence", term_pattern, F.col("peer")).alias("swapped"),
        )
    )


def _vectorize_texts(
    batches: Iterator[pa.RecordBatch], known: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Convert every text column to feature indices into ``known``, using a single Python worker."""

    def vectorize_column(column: pa.Array) -> pa.Array:
        if pa.types.is_integer(column.type):
            return column
        blocks = arrays.iter_text_blocks(column)
        return pa.concat_arrays(
            [_lookup_feature_indices(texts, known) for _, texts in blocks]
        )

    for batch in batches:
        yield pa.record_batch(
            [*map(vectorize_column, batch.columns)], batch.schema.names
        )


def _fit_logistic_regression(
    feature_sets: pa.Table,
    swaps: pa.Table,
    ridge: np.ndarray,
    pairing: float,
    num_iterations: int,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus pairing and per-weight ridge penalties by accelerated gradient descent."""
    n_features = len(ridge)
    design = _SparseDesignMatrix(feature_sets["features"], n_features)
    removed = _SparseDesignMatrix(swaps["lost"], n_features)
    added = _SparseDesignMatrix(swaps["gained"], n_features)
    positives = feature_sets["toxic"].to_numpy()
    negatives = feature_sets["texts"].to_numpy() - positives
    # Toxic texts are rare. Upweighting them by the square root of the class imbalance ratio gains
    # more recall than it loses in precision, which fully balancing the classes would not.
    positives = positives * np.sqrt(max(negatives.sum() / positives.sum(), 1))
    sample_weights = negatives + positives
    pair_weights, ridge = 2 * pairing * swaps["count"].to_numpy(), np.append(ridge, 0)

    # Row sums of an upper bound on the Hessian give per-weight step sizes that cannot overshoot.
    ones = np.ones(n_features)
    loss_bound = sample_weights / 4 * (design.times(ones) + 1)
    pairing_bound = pair_weights * (removed.times(ones) + added.times(ones))
    curvature = design.transposed_times(loss_bound)
    curvature += removed.transposed_times(pairing_bound) + added.transposed_times(
        pairing_bound
    )
    step_sizes = 1 / (np.append(curvature, loss_bound.sum()) + ridge)

    def gradient(params: np.ndarray) -> np.ndarray:
        residuals = (
            sample_weights * _sigmoid(design.times(params) + params[-1]) - positives
        )
        logit_diffs = pair_weights * (removed.times(params) - added.times(params))
        pairing_grad = removed.transposed_times(logit_diffs) - added.transposed_times(
            logit_diffs
        )
        return (
            np.append(
                design.transposed_times(residuals) + pairing_grad, residuals.sum()
            )
            + ridge * params
        )

    params = lookahead = np.zeros(n_features + 1)
    for iteration in range(num_iterations):
        updated = lookahead - step_sizes * gradient(lookahead)
        updated[:-1] = np.maximum(updated[:-1], 0)
        params, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - params
        )
    return params[:-1], float(params[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    max_examples: int = 25_000,
    max_features: int = 1_000,
    num_iterations: int = 600,
) -> ToxicityModel:
    """Fit the classifier on a bounded sample of the labelled documents.

    Sampling, feature selection and counterfactual generation run in Spark. Only the distinct sets
    of selected features are collected to the driver, at most ``max_examples`` times
    ``max_features`` values.

    Labels other than 0 and 1, and rows with a null id, are ignored. Rows are deduplicated by id,
    keeping the maximum label and the maximum text; a null text is treated as empty. If there are
    no toxic examples, the model predicts non-toxic for every text.

    Args:
        labels: The label for each id. The text is the model's only input.
        pairing: The loss weight of the squared logit difference for each counterfactual pair.
        max_examples: The maximum sample size. Rows are sampled by a hash of their id.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    label = labels[label_column].cast("double")
    sample = (
        labels.filter(label.isin(0, 1))
        .groupBy(labels[id_column].alias("id"))
        .agg(F.max(label).cast("int").alias("label"))
        .join(texts, "id", "semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    with working_tables(docs.sparkSession) as materialize:
        examples = materialize(
            texts.join(broadcast_if_small(materialize(sample)), "id")
            .groupBy("id", "label")
            .agg(F.make_valid_utf8(F.max("text")).alias("text"))
        )
        if examples.filter("label = 1").isEmpty():
            return ToxicityModel({}, -np.inf)
        selected = _select_features(examples, max_features)
        feature_names = pa.array(selected["feature"].to_pylist(), pa.string())
        vectorize = partial(_vectorize_texts, known=feature_names)
        feature_sets = (
            examples.select(F.col("text").alias("features"), "label")
            .mapInArrow(vectorize, "features array<int>, label int")
            .groupBy("features")
            .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
            .orderBy("features")
            .toArrow()
        )
        swaps = (
            counterfactual_sentences(examples, "text", identity_terms)
            .mapInArrow(vectorize, "sentence array<int>, swapped array<int>")
            .groupBy(
                F.array_except("sentence", "swapped").alias("lost"),
                F.array_except("swapped", "sentence").alias("gained"),
            )
            .count()
            .orderBy("lost", "gained")
            .toArrow()
        )
    ridge = (REFERENCE_G_STATISTIC / selected["evidence"].to_numpy()) ** 2
    weights, bias = _fit_logistic_regression(
        feature_sets, swaps, ridge, pairing, num_iterations
    )
    feature_weights = zip(feature_names.to_pylist(), weights.tolist(), strict=True)
    return ToxicityModel(
        {name: weight for name, weight in feature_weights if weight}, bias
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted``: 1 if ``score >= threshold``.

    A null text is treated as empty. There is no shuffle, and duplicate rows are preserved. Existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", model.probability(docs[text_column]))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would flag, leaving all columns unchanged."""
    return docs.filter(model.probability(docs[text_column]) < threshold)
