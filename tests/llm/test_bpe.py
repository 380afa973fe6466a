"""Tests that byte-level BPE matches tiktoken's token ids and round-trips losslessly."""

import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from epitide.llm import bpe, queries
from tests.llm.support import create_documents_df, with_conflicting_columns

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITE_SPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
TEXT_FRAGMENTS = [
    *WHITE_SPACE,
    *"      aZé9²'s!¿\0漢🙂​᠎́",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def independent():
    ranks = bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_round_trip_with_correct_ids_and_offsets(
    spark, tokenizer, independent
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(2_000)
    ]
    texts += [None, "", " ", "a" * 20_000, "añ 漢字 " * 30_000, "twice", "twice"]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "token_ids", "ids"
    )
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        offsets = [*zip(row["token_starts"], row["token_ends"], strict=True)]
        assert row["token_ids"] == independent.encode_ordinary(text)
        assert offsets == tokenizer.encode(text).offsets
        assert (row["decoded_text"], row["ids"]) == (text, "mine")


def test_text_longer_than_block_size_is_fully_encoded(spark, tokenizer, independent):
    text = " ".join(f"w{n % 50_000}" for n in range(800_000))
    docs = create_documents_df(spark, [(1, text), (2, "w1 w2 new")], partitions=1)
    actual = dict(
        bpe.encode(docs, tokenizer, outputs=["token_ids"]).drop("text").collect()
    )
    assert actual == {
        1: independent.encode_ordinary(text),
        2: independent.encode("w1 w2 new"),
    }


def test_partial_characters_and_unknown_ids_decode_to_replacement_character(
    spark, tokenizer, independent
):
    first, *rest = (
        independent.encode_single_token(bytes([byte])) for byte in "漢".encode()
    )
    token_id_lists = [[first, *rest], [first], [None, -3, 10**6], None, []]
    ids_df = spark.createDataFrame(
        enumerate(token_id_lists), "n int, token_ids array<int>"
    )
    rows = bpe.decode(ids_df, tokenizer).sort("n").collect()
    assert [row.decoded_text for row in rows] == ["漢", "�", "�" * 3, "", ""]
    assert rows[1].decoded_bytes == "漢".encode()[:1]


def test_invalid_utf8_bytes_are_replaced(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert decoded.select("decoded_text").first()[0] == "a�b"


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match="255"):
        bpe.tokenizer_from_ranks({bytes([byte]): byte for byte in range(255)})


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        queries.round_trip_texts(create_documents_df(spark, []), tokenizer).collect()
        == []
    )


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_dir, independent):
    def build_expected_row(doc):
        ids = independent.encode_ordinary(doc["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        digests = (hashlib.sha256(data).hexdigest() for data in payloads)
        return (doc["doc_id"], len(ids), *digests, len(doc["text"]))

    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )
