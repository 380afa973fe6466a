"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

Both directions are narrow transformations: nothing is shuffled, and only the vocabulary travels
to the executors.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from epitide.llm import arrays

# A task remembers the tokens of this many distinct segments. Frequent ones come early.
MAX_CACHED_SEGMENTS = 400_000
MAX_CACHED_BYTES = 16 * 1024**2

# The columns that encoding can add.
OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "packed_ids": "binary",
    "decoded_bytes": "binary",
}

_BLOCK_BYTES = 2 * 1024**2
_BYTES_PER_CALL = 16 * 1024
_TOKENS_PER_BLOCK = 1024**2
_REPLACEMENT_BYTES = "�".encode()

# The bytes with which a white-space character can begin in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def bytes_to_unicode() -> list[str]:
    """The visible character that stands for each byte: itself, or the next free one past U+00FF."""
    stand_ins = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != 0x20 for byte in range(256))
    return [
        chr(byte if shown else next(stand_ins)) for byte, shown in enumerate(visible)
    ]


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """A tokenizer that merges the neighbours whose joined bytes have the lowest rank first."""
    missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
    if missing:
        raise ValueError(
            f"A byte-level vocabulary needs all single bytes; {missing} have no rank"
        )
    table = bytes_to_unicode()
    ids = {
        token.decode("latin-1").translate(table): rank for token, rank in ranks.items()
    }
    merges = [
        (token[:cut], token[cut:])
        for token in sorted(ids, key=ids.get)
        for cut in range(1, len(token))
        if token[:cut] in ids and token[cut:] in ids
    ]
    tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """A rank file: one line per token, with its bytes in Base64 and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def get_token_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """The bytes of each id, found by reversing the byte table. An unused id reads as U+FFFD."""
    reverse = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    known = {
        number: token.translate(reverse).encode("latin-1")
        for token, number in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    return pa.array(
        [known.get(number, _REPLACEMENT_BYTES) for number in range(max(known) + 1)]
    )


def _split_segments(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Cut texts before each space that opens a word. Also tell where each text's segments begin.

    The tokenizer's own split pattern always cuts there too, so a segment has the same tokens
    wherever it stands.
    """
    offsets, data = arrays.binary_offsets_and_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    return arrays.binary_array(cuts, data).view(pa.string()), np.searchsorted(
        cuts, offsets
    )


class _Decoder:
    """Joins the bytes of lists of ids. An id outside the vocabulary reads as U+FFFD."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.pieces = pa.concat_arrays(
            [get_token_bytes(tokenizer), pa.array([_REPLACEMENT_BYTES])]
        )

    def __call__(self, offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
        unknown = len(self.pieces) - 1
        chosen = self.pieces.take(np.where((ids >= 0) & (ids < unknown), ids, unknown))
        byte_offsets, data = arrays.binary_offsets_and_bytes(chosen)
        return arrays.binary_array(byte_offsets[offsets], data)


class _Encoder:
    """Encodes blocks of texts inside one task, handing each distinct segment over only once."""

    def __init__(self, tokenizer: Tokenizer, outputs: Sequence[str]) -> None:
        self.tokenizer = tokenizer
        self.outputs = outputs
        self.decoder = _Decoder(tokenizer)
        offsets, data = arrays.binary_offsets_and_bytes(get_token_bytes(tokenizer))
        opens_character = np.append((data & 0xC0) != 0x80, True)
        self.byte_lengths = np.diff(offsets)
        self.characters = np.diff(
            arrays.lengths_to_offsets(opens_character)[offsets]
        ).astype(np.int32)
        self.starts_inside = ~opens_character[offsets[:-1]]
        self.cached = pa.array([], pa.string())
        self.cached_ids = pa.array([], pa.list_(pa.int32()))

    def _tokenize(self, segments: pa.StringArray) -> pa.ListArray:
        sizes = pc.binary_length(segments).to_numpy()
        parts = [np.empty(0, np.int32)]
        for rows in arrays.block_slices(sizes, _BYTES_PER_CALL):
            encoding = self.tokenizer.encode(
                segments[rows].to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            parts.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(parts)
        token_starts = arrays.lengths_to_offsets(self.byte_lengths[ids])
        return arrays.list_array(
            np.searchsorted(token_starts, arrays.lengths_to_offsets(sizes)), ids
        )

    def _ids_of(self, segments: pa.StringArray) -> pa.ListArray:
        coded = segments.dictionary_encode()
        places = np.array(pc.index_in(coded.dictionary, self.cached).fill_null(-1))
        is_new = places < 0
        new = coded.dictionary.filter(is_new)
        places[is_new] = len(self.cached) + np.arange(len(new))
        ids = pa.concat_arrays([self.cached_ids, self._tokenize(new)])
        if (
            len(self.cached) < MAX_CACHED_SEGMENTS
            and self.cached.nbytes < MAX_CACHED_BYTES
        ):
            self.cached, self.cached_ids = pa.concat_arrays([self.cached, new]), ids
        return ids.take(places[coded.indices.to_numpy()])

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        segments, first_segments = _split_segments(texts)
        segment_offsets, ids = arrays.list_offsets_and_values(self._ids_of(segments))
        offsets = segment_offsets[first_segments]
        opened = self.characters[ids]
        so_far = np.cumsum(np.insert(opened, 0, 0), dtype=np.int32)
        ends = so_far[1:] - np.repeat(so_far[offsets[:-1]], np.diff(offsets))
        starts = ends - opened - self.starts_inside[ids]
        makers = {
            "token_ids": partial(arrays.list_array, offsets, ids),
            "token_starts": partial(arrays.list_array, offsets, starts),
            "token_ends": partial(arrays.list_array, offsets, ends),
            "packed_ids": partial(
                arrays.binary_array, 4 * offsets, np.asarray(ids, "<i4")
            ),
            "decoded_bytes": partial(self.decoder, offsets, ids),
        }
        return pa.StructArray.from_arrays(
            [makers[name]() for name in self.outputs], self.outputs
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    outputs: Sequence[str] = ("token_ids", "token_starts", "token_ends"),
) -> DataFrame:
    """Add the ``token_ids`` of each whole text, and their ``token_starts`` and ``token_ends``.

    Offsets count code points, and ends are exclusive. Tokens that share the bytes of one
    character each span that whole character. No special tokens are added or recognised.

    A null or empty text has no tokens, and bytes that are not UTF-8 count as U+FFFD. Every row
    is encoded on its own, so repeated rows stay. Input columns with the added names are replaced.

    Args:
        tokenizer: The result of :func:`tokenizer_from_ranks`.
        outputs: The columns to add, all in one pass. ``packed_ids`` are the ids as little-endian
            32-bit integers, the layout that training loaders map. ``decoded_bytes`` is what
            :func:`decode` makes of the ids, for checking them.
    """
    result_type = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    encoder = _Encoder(tokenizer, outputs)
    encoded = arrays.map_texts(encoder, result_type, docs[text_column], _BLOCK_BYTES)
    fields = {name: F.col(outputs[0])[name] for name in outputs}
    return docs.withColumn(outputs[0], encoded).withColumns(fields)


def decode(
    encoded: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded_bytes`` of each list of ids, and those bytes as ``decoded_text``.

    Bytes are joined before they are read as UTF-8, which mends characters that were split over
    tokens. Where a list starts or ends inside a character, the bytes stay exact and the text
    shows U+FFFD. So does an id that is null or outside the vocabulary. A null or empty list
    gives an empty text. Repeated rows stay, and input columns with the added names are replaced.
    """
    decoder = _Decoder(tokenizer)

    def join_pieces(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
            for rows in arrays.block_slices(lengths, _TOKENS_PER_BLOCK):
                ids = lists[rows].flatten().fill_null(-1).to_numpy()
                yield decoder(arrays.lengths_to_offsets(lengths[rows]), ids)

    joined = arrays.map_batches(join_pieces, "binary", encoded[ids_column])
    text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return encoded.withColumn("decoded_bytes", joined).withColumn("decoded_text", text)
