"""Arrow and NumPy array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks process this much text at a time, which bounds memory usage regardless of batch size.
BLOCK_BYTES = 4 * 1024**2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(values[order], starts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is uniform and bijective."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets_and_values(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(lists).to_numpy()


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and a data buffer."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def block_slices(sizes: np.ndarray, block_size: int) -> Iterator[slice]:
    """Split rows into slices totalling at most ``block_size``, excluding each slice's last row."""
    starts = lengths_to_offsets(sizes + 1)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // block_size).tolist())
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield ``(row_slice, texts)`` blocks of about ``block_bytes``. Nulls become empty strings."""
    texts = texts.fill_null("").cast(pa.string())
    for row_slice in block_slices(pc.binary_length(texts).to_numpy(), block_bytes):
        yield row_slice, texts[row_slice]


def map_batches(
    func: Callable[[Iterable[pa.Array]], Iterable[pa.Array]],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` to a column as an iterator Arrow UDF. It must produce one result per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)

    return F.arrow_udf(process_batches, return_type)(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""

    def process_blocks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(block) for _, block in iter_text_blocks(batch, block_bytes)
            )

    return map_batches(
        process_blocks, return_type, F.make_valid_utf8(text.cast("string"))
    )


class TokenizedTexts(NamedTuple):
    """The words of a block of texts, dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
    dict_encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        dict_encoded.dictionary, dict_encoded.indices.to_numpy(), word_counts
    )
