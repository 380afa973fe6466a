"""Tests for integer packing, word splitting, prefix sums, connected components and scratch tables."""

import random
from itertools import accumulate, chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitide.llm import arrays, packets
from epitide.llm.components import connected_components
from epitide.llm.prefix_sums import with_exclusive_prefix_sum
from epitide.llm.scratch import store, working_tables
from tests.llm.support import setting, split_words


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))), st.booleans())
def test_pack_unpack_round_trips_int64_lists(int_lists, ascending):
    offsets = arrays.lengths_to_offsets(
        np.array([len(int_list) for int_list in int_lists], np.int64)
    )
    values = np.array([*chain(*int_lists)], np.int64)
    actual = packets.unpack(packets.pack(offsets, values, ascending), ascending)
    assert [array.tolist() for array in actual] == [offsets.tolist(), values.tolist()]


@given(st.lists(st.none() | st.text("aAÉé \t\n\v\f\r\x1c\x85\xa0\0")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    actual = []
    for _, block in arrays.iter_text_blocks(
        pa.array(texts, pa.string()), block_bytes=8
    ):
        words = arrays.split_words(block)
        decoded_words = words.vocabulary.take(words.codes)
        actual += arrays.list_array(
            arrays.lengths_to_offsets(words.per_text), decoded_words
        ).to_pylist()
    assert actual == [split_words(text) for text in texts]


@pytest.mark.parametrize("links_per_task", [30, 1_000])
def test_connected_components_handles_path_and_star_graphs(spark, links_per_task):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 160)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (7, 7), (500, 500), *edges[:3]], "node long, other long"
    )
    result_df = connected_components(edges_df.repartition(4), store, links_per_task)
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 160), 999], 100
    )
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_prefix_sums_carry_across_range_partitions(spark):
    rows = [(None if n % 4 else "rare", n, n % 7) for n in range(400)]
    df = spark.createDataFrame(rows, "source string, place int, size long")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = with_exclusive_prefix_sum(
            df, "size", ["source"], ["place"], store
        ).sort("place")
    for source in (None, "rare"):
        group_rows = [row for row in result_df.collect() if row.source == source]
        expected = [*accumulate((row.size for row in group_rows), initial=0)][:-1]
        assert [row.total_before for row in group_rows] == expected


def test_working_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with working_tables(spark) as materialize:
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not Path(urlsplit(file).path).exists()
