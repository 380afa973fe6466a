"""Find the word shingles that each document shares with others, ordered by document frequency.

Most shingles occur in a single document and cannot contribute to any overlap. To filter them out
cheaply, each block of documents builds an inverted index, stores its posting lists in one row, and
sends only their lengths for aggregation. Only totals greater than one are sent back. This avoids
skew: a shingle found in a third of the corpus costs one entry per block, like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epitide.llm import arrays, packets
from epitide.runtime import get_shuffle_partitions

# Approximate amount of input text per block, and per bucket that aggregates the blocks' counts.
BLOCK_BYTES = 6 * 1024**2

_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "counts": pa.binary(),
        "shingles": pa.binary(),
        "first_place": pa.int64(),
        "places": pa.binary(),
        "ids": pa.list_(pa.int64()),
        "holders": pa.binary(),
    }
)


def _build_messages(**columns: object) -> pa.Table:
    nulls = [None] * len(columns["block"])
    return pa.table(
        {name: columns.get(name, nulls) for name in _MESSAGE_SCHEMA.names},
        _MESSAGE_SCHEMA,
    )


def hash_shingles(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 63-bit hash and row index of every shingle.

    A text with at least one but fewer than ``size`` words produces a single shingle.
    """
    words = arrays.split_words(texts)
    vocab_bytes = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad short texts to the length of one shingle.
    padded_lengths = np.where(words.per_text > 0, np.maximum(words.per_text, size), 0)
    rows = arrays.lengths_to_parent_indices(padded_lengths)
    positions = np.arange(len(rows)) - arrays.lengths_to_offsets(padded_lengths)[rows]
    sequence = np.zeros(len(rows) + size, np.uint64)
    sequence[: len(rows)][positions < words.per_text[rows]] = word_hashes[words.codes]

    hashes = np.zeros(len(rows), np.uint64)
    for offset in range(size):
        hashes = arrays.splitmix64(hashes + sequence[offset : offset + len(rows)])
    in_bounds = positions + size <= padded_lengths[rows]
    return (hashes[in_bounds] >> 1).astype(np.int64), rows[in_bounds]


def _build_inverted_lists(
    batches: Iterator[pa.RecordBatch], size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row of posting lists and one row of list lengths per bucket."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for rows, texts in arrays.iter_text_blocks(batch["text"], BLOCK_BYTES):
            hashes, doc_indices = hash_shingles(texts, size)
            shingles, shingle_indices = np.unique(hashes, return_inverse=True)
            postings = arrays.distinct(shingle_indices << 32 | doc_indices)
            counts = np.bincount(postings >> 32)
            block_id = next(block_ids)
            yield from _build_messages(
                bucket=[-1 - block_id],
                block=[block_id],
                counts=packets.pack(np.array([0, len(counts)]), counts),
                ids=arrays.list_array(np.array([0, len(texts)]), batch["id"][rows]),
                holders=packets.pack(
                    np.array([0, len(postings)]), postings & 0xFFFFFFFF
                ),
            ).to_batches()

            bucket_ids = (shingles >> 32) * buckets >> 31
            offsets = arrays.run_offsets(bucket_ids)
            yield from _build_messages(
                bucket=bucket_ids[offsets[:-1]],
                block=np.full(len(offsets) - 1, block_id),
                counts=packets.pack(offsets, counts),
                shingles=packets.pack(offsets, shingles, rising=True),
                first_place=offsets[:-1],
            ).to_batches()


def _count_shared_shingles(asked: pa.Table) -> pa.Table:
    """Return the global document frequencies of each block's shared shingles in one bucket.

    Posting-list rows pass through unchanged. Downstream, a shingle is identified by its bucket and
    its rank within that bucket. These ids preserve hash order and pack into far fewer bytes.
    """
    if asked["holders"][0].is_valid:
        return asked
    offsets, shingles = packets.unpack(asked["shingles"], rising=True)
    ranks = np.unique(shingles, return_inverse=True)[1]
    doc_freqs = np.bincount(ranks, packets.unpack(asked["counts"])[1]).astype(np.int64)[
        ranks
    ]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    local_indices = shared_indices + np.repeat(
        asked["first_place"].to_numpy() - offsets[:-1], np.diff(shared_offsets)
    )
    return _build_messages(
        block=asked["block"],
        counts=packets.pack(shared_offsets, doc_freqs[shared_indices]),
        shingles=packets.pack(
            shared_offsets,
            asked["bucket"][0].as_py() << 32 | ranks[shared_indices],
            rising=True,
        ),
        places=packets.pack(shared_offsets, local_indices, rising=True),
    ).filter(np.diff(shared_offsets) > 0)


def _assemble_shingle_sets(
    messages: pa.Table, min_shared_fraction: Fraction
) -> pa.Table:
    """Combine a block's posting lists and document frequencies into one row per document."""
    postings_row = messages.filter(messages["holders"].is_valid())
    frequency_rows = messages.filter(messages["places"].is_valid())
    ids = postings_row["ids"][0].values
    doc_indices = packets.unpack(postings_row["holders"])[1]
    lists = arrays.list_array(
        arrays.lengths_to_offsets(packets.unpack(postings_row["counts"])[1]),
        doc_indices,
    )

    shingles = packets.unpack(frequency_rows["shingles"], rising=True)[1]
    rarest_first = np.lexsort((shingles, packets.unpack(frequency_rows["counts"])[1]))
    local_indices = packets.unpack(frequency_rows["places"], rising=True)[1]
    offsets, shared_doc_indices = arrays.list_offsets_and_values(
        lists.take(local_indices[rarest_first])
    )
    shingles = np.repeat(shingles[rarest_first], np.diff(offsets))

    sizes, shared_counts = (
        np.bincount(rows, minlength=len(ids))
        for rows in (doc_indices, shared_doc_indices)
    )
    meets_threshold = (
        shared_counts * min_shared_fraction.denominator
        >= sizes * min_shared_fraction.numerator
    )
    posting_mask = meets_threshold[shared_doc_indices]
    shingles_by_doc = shingles[posting_mask][
        packets.group_by_destination(shared_doc_indices[posting_mask])[0]
    ]
    lists = arrays.list_array(
        arrays.lengths_to_offsets(shared_counts * meets_threshold), shingles_by_doc
    )
    return pa.table({"id": ids, "size": sizes, "shingles": lists})


def find_shared_shingles(
    docs: DataFrame, size: int, min_shared_fraction: Fraction
) -> DataFrame:
    """Return the shingle set ``size`` and shared ``shingles`` for each row of ``id`` and ``text``.

    Shingles are integer ids, sorted by ascending document frequency and then by value. The list
    is empty if the shared shingles make up less than ``min_shared_fraction`` of the set.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        2 * get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / BLOCK_BYTES),
    )
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)

    def assemble_block(messages: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(messages, min_shared_fraction)

    # Sort so that block boundaries are deterministic across task retries.
    return (
        docs.sortWithinPartitions("id", "text")
        .mapInArrow(
            partial(_build_inverted_lists, size=size, buckets=num_buckets),
            message_schema,
        )
        .groupBy("bucket")
        .applyInArrow(_count_shared_shingles, message_schema)
        .groupBy("block")
        .applyInArrow(assemble_block, "id long, size long, shingles array<long>")
    )
