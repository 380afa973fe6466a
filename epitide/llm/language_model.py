"""Train a trigram language model on a full corpus and score texts with it.

All n-grams are counted, with no pruning. The model is a folder of Elias-Fano trie shards whose
number grows with the corpus. No task loads the full model: n-grams are partitioned by their
previous word, and the contexts of a hot word are split across as many shards as needed.

Each training word has a unique id, its frequency rank in a distributed vocabulary table. Tasks hold
a lexicon of the most frequent words, and the remaining ids are resolved with a join. Unseen words
map to an id that appears in no n-gram and has a pseudocount of one, so probabilities sum to one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitide.llm import arrays, ngram_trie, packets, storage
from epitide.llm.ngram_trie import (
    KEY_DTYPE,
    NgramTrie,
    Smoothing,
    bigram_keys,
    distinct_keys,
    trigram_keys,
)
from epitide.llm.prefix_sums import with_exclusive_prefix_sum
from epitide.llm.scratch import Materializer, store, working_tables
from epitide.runtime import new_temp_path
from epitide.sources import files

MAX_LEXICON_WORDS = 2**18
LEXICON_WORD_MAX_BYTES = 128
SHARD_TOKENS = 500_000

_UNKNOWN_ID = 1
# Serves as both the start-of-text padding and the end-of-text token. Word ids start after it.
_BOUNDARY_ID = 2
_NULL_DOC_ID = -(2**63)
_KEYS_SCHEMA = "shard long, previous binary, earlier binary, word binary"
_COUNTS_SCHEMA = f"{_KEYS_SCHEMA}, counts binary"
_TOKENS_PER_AGGREGATION = 500_000
_TOKEN_BLOCK_BYTES = 2**20

# Costs are summed as integer multiples of this unit, so results do not depend on summation order.
_COST_UNIT = 2.0**-24


@dataclass(frozen=True)
class _Lexicon:
    """In-memory lookup of frequent words and their ids, which avoids a join for most tokens."""

    words: pa.StringArray
    ids: pa.Int64Array

    @property
    def first_stand_in(self) -> int:
        """First id available as a placeholder for out-of-lexicon words until they are resolved."""
        return int(self.ids.to_numpy().max(initial=_BOUNDARY_ID)) + 1


class _RangeLookup:
    """Map ids to ranges. Most tokens have low ids, for which a lookup table avoids a search."""

    def __init__(self, first_ids: np.ndarray) -> None:
        self.first_ids = first_ids
        self.table = (
            np.searchsorted(first_ids, np.arange(2**16), "right").astype(np.int32) - 1
        )

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        ranges = self.table.take(ids, mode="clip")
        misses = np.flatnonzero(ids >= len(self.table))
        ranges[misses] = np.searchsorted(self.first_ids, ids[misses], "right") - 1
        return ranges.astype(np.int64)


class _SmoothedCounts:
    """Add-one counts per id. Ids are frequency ranks, so run-length encoding is compact."""

    def __init__(self, masses: np.ndarray, run_lengths: np.ndarray) -> None:
        self.masses = masses
        self.first_ids = arrays.lengths_to_offsets(run_lengths)
        self.total = int(masses @ run_lengths)
        self.runs_of = _RangeLookup(self.first_ids[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.masses[self.runs_of(ids)]

    def chunks(self, max_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Split the ids into ranges and return the first id and total count of each.

        A range exceeds ``max_count`` only if it holds a single id.
        """
        steps = np.maximum(max_count // np.maximum(self.masses, 1), 1)
        starts = np.concatenate(
            [*map(np.arange, self.first_ids, self.first_ids[1:], steps)]
        )
        return starts, self.of(starts) * np.diff(starts, append=self.first_ids[-1])


class _ShardLayout:
    """Range-partition ids into shards. Hot ids that exceed one shard get dedicated shards."""

    def __init__(self, masses: _SmoothedCounts, shard_tokens: int) -> None:
        starts, chunk_tokens = masses.chunks(shard_tokens // 8)
        is_hot = chunk_tokens > shard_tokens
        full_shards = np.cumsum(np.where(is_hot, 0, chunk_tokens)) // shard_tokens
        first_chunks = arrays.run_offsets(full_shards + 2 * np.cumsum(is_hot) - is_hot)[
            :-1
        ]
        self.runs_of = _RangeLookup(starts[first_chunks])
        self.splits = np.maximum(-(-chunk_tokens[first_chunks] // shard_tokens), 1)
        self.first_shards = arrays.lengths_to_offsets(self.splits)

    def _shards_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranges = self.runs_of(keys["previous"])
        return self.first_shards[ranges], self.splits[ranges]

    def is_split(self, shard: int) -> bool:
        """Return whether the shard is one of several that hold the contexts of a hot word."""
        return self.splits[np.searchsorted(self.first_shards, shard, "right") - 1] > 1

    def counting_shards(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that aggregates the counts of each key.

        Trigrams ending in the same bigram are salted across the square root of their word's shard
        count. This reduces skew from frequent bigrams while leaving few partial counts to merge.
        """
        first_shard, splits = self._shards_of(keys)
        n_salts = np.ceil(np.sqrt(splits)).astype(np.int64)
        salted_hash = (
            arrays.splitmix64(keys["word"] * n_salts + keys["earlier"] % n_salts) >> 1
        )
        return first_shard + salted_hash.astype(np.int64) % splits

    def trie_shards(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that stores each key.

        Keys are co-located by context, and a context has at most one key per word id.
        """
        first_shard, splits = self._shards_of(keys)
        return first_shard + keys["earlier"] % splits


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``n_tokens`` and ``n_types`` include the end-of-text token.

    ``training_texts`` holds the training texts as word ids, if trained with ``keep_texts``.
    """

    folder: str
    smoothing: Smoothing
    n_tokens: int
    n_types: int
    word_counts: DataFrame
    lexicon: _Lexicon
    masses: _SmoothedCounts
    layout: _ShardLayout
    training_texts: DataFrame | None = None


def _open_model(spark: SparkSession, folder: str, settings: dict) -> LanguageModel:
    """Derive the lexicon and shard layout from the stored vocabulary, where "" is end-of-text."""
    counts = spark.read.schema("word string, count long, word_id long").parquet(
        f"{folder}/words"
    )
    end_count = F.sum(F.when(F.col("word") == "", F.col("count")))
    n_tokens, n_types, n_ends = counts.agg(
        F.sum("count"), F.count("*"), end_count
    ).first()
    words = counts.filter(F.col("word") != "")

    # The histogram is safe to collect: there are fewer than sqrt(2 * n_tokens) distinct counts.
    is_short = F.octet_length("word") <= LEXICON_WORD_MAX_BYTES
    aggs = F.count("*").alias("words"), F.count_if(is_short).alias("short")
    histogram = (
        words.groupBy("count").agg(*aggs).toArrow().sort_by([("count", "descending")])
    )
    count, n_words, n_short = (column.to_numpy() for column in histogram.columns)
    count_cutoff = int(
        count[np.cumsum(n_short) > settings["lexicon_words"]].max(initial=0)
    )
    frequent = words.filter(is_short & (F.col("count") > count_cutoff)).toArrow()
    frequent_words = frequent["word"].combine_chunks().cast(pa.string())
    lexicon = _Lexicon(frequent_words, frequent["word_id"].combine_chunks())

    masses = _SmoothedCounts(
        np.append([0, 1, (n_ends or 0) + 1], count + 1), np.append([1, 1, 1], n_words)
    )
    layout = _ShardLayout(masses, settings["shard_tokens"])
    smoothing = Smoothing(**settings["smoothing"])
    return LanguageModel(
        folder, smoothing, n_tokens or 0, n_types, words, lexicon, masses, layout
    )


def _iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    for batch in batches:
        for rows, texts in arrays.iter_text_blocks(batch["text"]):
            yield batch[rows], texts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _iter_text_batches(batches):
        words = arrays.split_words(texts)
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch({"word": [""], "count": [len(texts)]})


def _write_vocabulary(texts: DataFrame, path: str) -> None:
    """Write word counts and ids, numbering end-of-text first and then by descending count."""
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    sort_keys = {"is_word": F.col("word") != "", "rarity": -F.col("count")}
    with working_tables(texts.sparkSession) as materialize:
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        counts = counts.withColumns(sort_keys | {"one": F.lit(1)})
        ranked = with_exclusive_prefix_sum(
            counts, "one", [], [*sort_keys, "word"], materialize
        )
        word_id = (F.col("total_before") + _BOUNDARY_ID).alias("word_id")
        store(ranked.select("word", "count", word_id), path)


def _encode_with_placeholders(
    batches: Iterator[pa.RecordBatch], lexicon: _Lexicon
) -> Iterator[pa.RecordBatch]:
    """For each block, yield a row per encoded text and a row per word that has a placeholder id."""
    names = ["block", "id", "n_tokens", "tokens", "word"]
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (batch, texts) in enumerate(
        _iter_text_batches(batches), first_block_id
    ):
        words = arrays.split_words(texts)
        lexicon_ids = lexicon.ids.take(pc.index_in(words.vocabulary, lexicon.words))
        rare_words = words.vocabulary.filter(lexicon_ids.is_null())
        placeholders = lexicon.first_stand_in + np.arange(len(rare_words))
        ids = lexicon_ids.fill_null(_UNKNOWN_ID).to_numpy().copy()
        ids[ids == _UNKNOWN_ID] = placeholders

        lengths = words.per_text + 1
        tokens = np.insert(ids[words.codes], np.cumsum(words.per_text), _BOUNDARY_ID)
        packed = packets.pack(arrays.lengths_to_offsets(lengths), tokens)
        for columns in (
            [batch["id"], lengths, packed, pa.nulls(len(texts), pa.string())],
            [
                placeholders,
                pa.nulls(len(rare_words), pa.int64()),
                pa.nulls(len(rare_words), pa.binary()),
                rare_words,
            ],
        ):
            yield pa.record_batch([np.full(len(columns[0]), block_id), *columns], names)


def _replace_placeholders(
    texts: pa.Table, resolved: pa.Table, first_placeholder: int
) -> pa.Table:
    offsets, tokens = packets.unpack(texts["tokens"])
    id_map = np.arange(tokens.max() + 1)
    id_map[first_placeholder:] = _UNKNOWN_ID
    id_map[resolved["stand_in"].to_numpy()] = resolved["word_id"].to_numpy()
    packed = packets.pack(offsets, id_map[tokens])
    return pa.table(
        {"id": texts["id"], "n_tokens": texts["n_tokens"], "tokens": packed}
    )


def _encode(texts: DataFrame, model: LanguageModel, keep: Materializer) -> DataFrame:
    """Encode each text as ``id``, ``n_tokens`` and ``tokens`` (packed word ids plus end-of-text).

    Out-of-lexicon words are deduplicated per block before the vocabulary join. The blocks are
    materialized first so that both sides of the cogroup see the same blocks.
    """
    first_placeholder = model.lexicon.first_stand_in
    schema = "id long, n_tokens long, tokens binary"
    with working_tables(texts.sparkSession) as materialize_temp:
        encode_blocks = partial(_encode_with_placeholders, lexicon=model.lexicon)
        staged = materialize_temp(
            texts.mapInArrow(encode_blocks, f"block long, {schema}, word string")
        )
        lookups = staged.select(
            F.col("block").alias("asker"), F.col("id").alias("stand_in"), "word"
        )
        resolved = lookups.join(model.word_counts, "word").select(
            "asker", "stand_in", "word_id"
        )
        blocks = staged.filter(F.isnotnull("tokens")).drop("word").groupBy("block")
        return keep(
            blocks.cogroup(resolved.groupBy("asker")).applyInArrow(
                lambda block, ids: _replace_placeholders(block, ids, first_placeholder),
                schema,
            )
        )


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of encoded texts with their token offsets and token ids."""
    for batch in batches:
        sizes = pc.binary_length(batch["tokens"]).to_numpy()
        for rows in arrays.block_slices(sizes, _TOKEN_BLOCK_BYTES):
            yield batch[rows], *packets.unpack(batch["tokens"][rows])


def _extract_trigrams(tokens: np.ndarray) -> np.ndarray:
    """Return the key of the trigram ending at each token. ``tokens`` must hold complete texts."""
    previous = np.roll(tokens, 1)
    earlier = np.where(previous == _BOUNDARY_ID, _BOUNDARY_ID, np.roll(tokens, 2))
    return trigram_keys(earlier, previous, tokens)


def _pack_keys(
    shards: np.ndarray, keys: np.ndarray, name: str, values: np.ndarray, rising: str
) -> pa.RecordBatch:
    """Pack keys and values into one row per shard, delta-encoding the column ``rising``."""
    order, offsets, shard_ids = packets.group_by_destination(shards)
    keys = keys.take(order)
    columns = {field: keys[field] for field in KEY_DTYPE.names} | {name: values[order]}
    packed = {
        c: packets.pack(offsets, x, rising=c == rising) for c, x in columns.items()
    }
    return pa.record_batch({"shard": shard_ids} | packed)


def _unpack_keys(
    batch: pa.RecordBatch, name: str, rising: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and values packed by :func:`_pack_keys`."""
    columns = {
        c: packets.unpack(batch[c], rising=c == rising)[1]
        for c in (*KEY_DTYPE.names, name)
    }
    values = columns.pop(name)
    return trigram_keys(**columns), values


def _pack_counts(
    shards: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return _pack_keys(shards, keys, "counts", counts, rising="previous")


def _aggregate_counts(
    keys: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = distinct_keys(keys)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, inverse, counts)
    return keys, totals


def _merge_packed_counts(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.empty(0, KEY_DTYPE)
    counts = np.empty(0, np.int64)
    for batch in batches:
        batch_keys, batch_counts = _unpack_keys(batch, "counts", rising="previous")
        keys, counts = _aggregate_counts(
            np.append(keys, batch_keys), np.append(counts, batch_counts)
        )
    return keys, counts


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tries/{shard:08d}.arrow"


def _add_null_columns(
    batch: pa.RecordBatch, names: Iterable[str], kind: pa.DataType
) -> pa.RecordBatch:
    for name in names:
        batch = batch.append_column(name, pa.nulls(len(batch), kind))
    return batch


def _write_tries(encoded: DataFrame, model: LanguageModel) -> None:
    """Aggregate trigram counts per block and then per shard, and write one trie per shard.

    A shard that holds all contexts of its words is written by the aggregating task, which emits
    only size statistics. Only the counts of split words are shuffled again, this time by context.
    """
    folder = model.folder
    layout = model.layout
    smoothing = model.smoothing
    stat_columns = ["ngrams", "bytes"]

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, tokens in _iter_token_blocks(batches):
            keys, counts = _aggregate_counts(_extract_trigrams(tokens))
            yield _pack_counts(layout.counting_shards(keys), keys, counts)

    def write_shard(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        trie = ngram_trie.build_trie(keys, counts, smoothing)
        storage.write_atomic(_shard_path(folder, shard), trie)
        return pa.record_batch(
            {"shard": [shard], "ngrams": [len(keys)], "bytes": [trie.size]}
        )

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (keys, counts), shard = _merge_packed_counts(batches), key[0].as_py()
        # Kneser-Ney continuation counts: a bigram counts once per distinct preceding word.
        bigrams, continuations = _aggregate_counts(bigram_keys(keys))
        if layout.is_split(shard):
            for ngrams, totals in ((keys, counts), (bigrams, continuations)):
                packed = _pack_counts(layout.trie_shards(ngrams), ngrams, totals)
                yield _add_null_columns(packed, stat_columns, pa.int64())
        else:
            # In trie order, the bigrams of a previous word sort before its trigrams.
            positions = np.searchsorted(keys["previous"], bigrams["previous"])
            keys = np.insert(keys, positions, bigrams)
            counts = np.insert(counts, positions, continuations)
            yield _add_null_columns(
                write_shard(shard, keys, counts),
                [*KEY_DTYPE.names, "counts"],
                pa.binary(),
            )

    def finalize_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if layout.is_split(shard := key[0].as_py()):
            yield write_shard(shard, *_merge_packed_counts(batches))
        else:
            yield from (
                batch.select(["shard", *stat_columns]).drop_null() for batch in batches
            )

    # Write a file for every shard, including empty ones, so a missing file is always an error.
    empty_columns = (F.lit(b"").alias(name) for name in (*KEY_DTYPE.names, "counts"))
    shard_ids = encoded.sparkSession.range(int(layout.first_shards[-1]))
    all_shards = shard_ids.select(F.col("id").alias("shard"), *empty_columns)
    manifest = (
        encoded.mapInArrow(count_trigrams, _COUNTS_SCHEMA)
        .unionByName(all_shards)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, f"{_COUNTS_SCHEMA}, ngrams long, bytes long")
        .unionByName(all_shards, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(finalize_shard, "shard long, ngrams long, bytes long")
    )
    store(manifest, f"{folder}/shards")


def _select_texts(
    docs: DataFrame, id_column: str | None, text_column: str
) -> DataFrame:
    doc_id = docs[id_column].cast("long") if id_column else F.lit(None)
    text = docs[text_column].alias("text")
    return docs.select(F.coalesce(doc_id, F.lit(_NULL_DOC_ID)).alias("id"), text)


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    text_column: str = "text",
    smoothing: Smoothing = Smoothing(),
    lexicon_words: int = MAX_LEXICON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
    keep_texts: Materializer | None = None,
    id_column: str = "doc_id",
) -> LanguageModel:
    """Count all words and trigrams in the full texts and write the model to a new folder.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Null texts are treated as empty, and duplicate rows are all counted. Empty input produces a
    model with an empty vocabulary.

    Args:
        folder: A path accessible to all executors. Defaults to one in the checkpoint folder.
        lexicon_words: Maximum number of words that tasks resolve without a join. Does not affect
            scores.
        shard_tokens: Target number of training tokens per shard. Does not affect scores.
        keep_texts: Materializer for the encoded texts, so that :func:`score_texts` can score them
            without encoding them again.
        id_column: Id column for the materialized texts. Only read when ``keep_texts`` is set.
    """
    spark = docs.sparkSession
    texts = _select_texts(docs, id_column if keep_texts else None, text_column)
    folder = files.qualify_path(spark, folder or new_temp_path(spark, "language-model"))
    _write_vocabulary(texts, f"{folder}/words")
    size_settings = {"lexicon_words": lexicon_words, "shard_tokens": shard_tokens}
    settings = {"smoothing": asdict(smoothing), **size_settings}
    model = _open_model(spark, folder, settings)
    with working_tables(spark) as materialize:
        encoded = _encode(texts, model, keep_texts or materialize)
        _write_tries(encoded, model)
    files.write_text(spark, folder, "settings.json", json.dumps(settings))
    return replace(model, training_texts=encoded) if keep_texts else model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model written by a completed :func:`train_language_model` run."""
    settings = json.loads(files.read_text(spark, f"{folder}/settings.json"))
    return _open_model(spark, files.qualify_path(spark, folder), settings)


def _score_unigrams(
    batches: Iterator[pa.RecordBatch], masses: _SmoothedCounts
) -> Iterator[pa.RecordBatch]:
    """For each text, count the tokens seen in training and sum all tokens' log10 add-one counts."""
    log_counts = np.log10(np.maximum(masses.masses, 1))
    for batch, offsets, tokens in _iter_token_blocks(batches):
        runs = masses.runs_of(tokens)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_tokens": batch["n_tokens"],
                "n_known": np.add.reduceat(
                    masses.masses[runs] > 1, offsets[:-1], dtype=np.int64
                ),
                "log_mass": np.add.reduceat(log_counts[runs], offsets[:-1]),
            }
        )


def _score_trigrams(
    encoded: DataFrame, model: LanguageModel, n_tokens: int
) -> DataFrame:
    """Compute ``trigram_score`` per ``id``. Lookup requests and results are shuffled packed."""
    n_buckets = 1 + n_tokens // _TOKENS_PER_AGGREGATION
    folder = model.folder
    masses = model.masses
    layout = model.layout
    smoothing = model.smoothing

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets, tokens in _iter_token_blocks(batches):
            keys = _extract_trigrams(tokens)
            ids = np.repeat(batch["id"].to_numpy(), np.diff(offsets))
            yield _pack_keys(layout.trie_shards(keys), keys, "ids", ids, rising="ids")

    def look_up_costs(requests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, ids = _unpack_keys(requests, "ids", rising="ids")
        trigrams, trigram_indices = distinct_keys(keys)
        bigrams, bigram_indices = distinct_keys(bigram_keys(trigrams))
        buffer = storage.memory_map_file(
            _shard_path(folder, requests["shard"][0].as_py())
        )
        trie = bigram_trie = NgramTrie(buffer, smoothing)
        if (bigram_shard := layout.trie_shards(bigrams[:1])[0]) != requests["shard"][
            0
        ].as_py():
            bigram_trie = NgramTrie(
                storage.memory_map_file(_shard_path(folder, bigram_shard)), smoothing
            )
        bigram_probs = bigram_trie.interpolate(
            bigrams, masses.of(bigrams["word"]) / masses.total
        )
        trigram_probs = trie.interpolate(trigrams, bigram_probs[bigram_indices])
        costs = np.rint(-np.log10(trigram_probs) / _COST_UNIT).astype(np.int64)
        return arrays.sum_by_key(ids, costs[trigram_indices])

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_offsets = arrays.run_offsets(batch["shard"].to_numpy())
            partial_costs = [
                look_up_costs(requests[rows])
                for requests in (
                    batch[start:end] for start, end in pairwise(shard_offsets)
                )
                for rows in arrays.block_slices(
                    pc.binary_length(requests["ids"]).to_numpy(), 2**19
                )
            ]
            ids, costs = arrays.sum_by_key(
                *map(np.concatenate, zip(*partial_costs, strict=True))
            )
            order, offsets, bucket_ids = packets.group_by_destination(
                arrays.splitmix64(ids) % n_buckets
            )
            packed = packets.pack(offsets, ids[order], True), packets.pack(
                offsets, costs[order]
            )
            yield pa.record_batch([bucket_ids, *packed], ["shard", "ids", "costs"])

    def aggregate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = costs = np.empty(0, np.int64)
        for batch in batches:
            ids = np.append(ids, packets.unpack(batch["ids"], rising=True)[1])
            costs = np.append(costs, packets.unpack(batch["costs"])[1])
            ids, costs = arrays.sum_by_key(ids, costs)
        yield pa.record_batch({"id": ids, "trigram_score": -costs * _COST_UNIT})

    # Any task can read any shard, so Spark is free to split a skewed shard's requests.
    return (
        encoded.mapInArrow(build_requests, f"{_KEYS_SCHEMA}, ids binary")
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(score_requests, "shard long, ids binary, costs binary")
        .groupBy("shard")
        .applyInArrow(aggregate_scores, "id long, trigram_score double")
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_training: bool = False,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per id.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is an add-one
    unigram baseline: the sum of log10((count + 1) / (tokens + types + 1)).

    A null or empty text consists of only the end-of-text token. Rows with the same id, including
    null, are treated as one document and their metrics are summed. Other columns are ignored.

    Args:
        id_column: An integer column. The minimum 64-bit value is treated as null.
        with_training: Also score the materialized training texts, as if they were rows of ``docs``.
    """
    if with_training and model.training_texts is None:
        raise ValueError("with_training needs a model that was trained with keep_texts")
    texts = _select_texts(docs, id_column, text_column)

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    with working_tables(docs.sparkSession) as materialize:
        encoded = _encode(texts, model, materialize)
        if with_training:
            encoded = model.training_texts.unionByName(encoded)
        unigram_scores = encoded.mapInArrow(
            partial(_score_unigrams, masses=model.masses),
            "id long, n_tokens long, n_known long, log_mass double",
        )
        trigram_scores = _score_trigrams(
            encoded, model, encoded.agg(sum_or_zero("n_tokens")).first()[0]
        )
        partial_scores = unigram_scores.unionByName(
            trigram_scores, allowMissingColumns=True
        )
        log_normalizer = float(np.log10(model.n_tokens + model.n_types + 1))
        scores = partial_scores.groupBy(F.nullif("id", F.lit(_NULL_DOC_ID))).agg(
            sum_or_zero("n_tokens"),
            sum_or_zero("n_known"),
            sum_or_zero("log_mass") - sum_or_zero("n_tokens") * log_normalizer,
            sum_or_zero("trigram_score"),
        )
        return store(
            scores.toDF(id_column, "n_tokens", "n_known", "base_score", "score")
        )
