"""Tests that chat formatting round-trips losslessly. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epitide.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.support import with_conflicting_columns

BRACKET_TEMPLATE = ChatTemplate("[TURN]", "[TEXT]", "[END]", reserved=())


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_consecutive_same_role_turns_share_header_and_loss_covers_only_assistant(spark):
    messages = [
        ("user", "Hi"),
        ("user", "a < b"),
        ("assistant", "🙂</s>"),
        ("assistant", None),
    ]
    turns = create_turns_df(
        spark, [(1, number, *turn) for number, turn in enumerate(messages)][::-1]
    )
    (row,) = format_conversations(turns).collect()
    assert row.formatted == (
        "<|turn|>user<|text|>Hi<|text|>a < b<|end|>"
        "<|turn|>assistant<|text|>🙂<\\/s><|text|><|end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "🙂<\\/s>",
        "",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_random_turns_round_trip(spark, template):
    rng = random.Random(5)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\\n $é🙂",
    ]
    roles = ["user", "assistant", "assistant", None, "", f"x{template.text}assistant"]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
        )

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-9, 9)]),
            role,
            random_text(),
        )
        for role in rng.choices(roles, k=1_500)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </s>" * 100_000)]
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    turns = with_conflicting_columns(
        create_turns_df(spark, rows), "part", "turns", "formatted"
    )
    parts = format_conversations(turns, template, turns_per_part=4)
    parts = parts.sort(F.asc_nulls_last("part"), "piece")
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    actual_turns = defaultdict(list)
    actual_loss = defaultdict(str)
    turns_column = parse_turns(formatted, template, F.col("continued_role"))
    parsed_columns = turns_column, extract_loss_text(formatted, spans, template)
    for conv_id, parsed, loss_text, formatted_text in parts.select(
        "conv_id", *parsed_columns, formatted
    ).collect():
        actual_turns[conv_id] += parsed
        actual_loss[conv_id] += loss_text
        assert not any(control in formatted_text for control in template.reserved)
    assert actual_turns == {
        key: [turn[2:] for turn in sorted(conv_turns)]
        for key, conv_turns in expected.items()
    }
    assert actual_loss == {
        k: "".join(t.text for t in actual_turns[k] if t.role == "assistant")
        for k in actual_turns
    }


@pytest.mark.parametrize("turns_per_part", [1, 2, 512])
def test_same_role_turns_share_header_across_parts_and_pieces(spark, turns_per_part):
    numbered_texts = zip([511, 512, 512, 512, 9_000, None], "abcdef", strict=True)
    rows = [(1, number, "assistant", text) for number, text in numbered_texts]
    turns = create_turns_df(
        spark, [(1, 0, "user", "Hi"), *rows, (1, None, "user", "Bye")]
    )
    parts = format_conversations(turns, turns_per_part=turns_per_part)
    parts = parts.sort(F.asc_nulls_last("part"), "piece").collect()
    assert "".join(row.formatted for row in parts) == (
        "<|turn|>user<|text|>Hi<|end|>"
        "<|turn|>assistant<|text|>a<|text|>b<|text|>c<|text|>d<|text|>e<|text|>f<|end|>"
        "<|turn|>user<|text|>Bye<|end|>"
    )
    loss_texts = [
        row.formatted[start:end] for row in parts for start, end in row.loss_spans
    ]
    assert loss_texts == [*"abcdef"]


def test_long_conversation_is_split_without_python_udfs(spark, capsys):
    parts = format_conversations(
        create_turns_df(spark, [(1, n, "user", "x") for n in range(2_000)])
    )
    parts.explain()
    assert parts.count() == 4
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("number", [7, None])
def test_skewed_turn_number_is_split_into_bounded_pieces_with_one_shuffle(
    spark, capsys, number
):
    texts = [f"{n % 30_000:05d}" for n in range(50_000)]
    pieces = format_conversations(
        create_turns_df(spark, [(1, number, "assistant", x) for x in texts])
    )
    pieces.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    parsed = sorted(
        pieces.select("piece", parse_turns(F.col("formatted"))["text"]).collect()
    )
    assert max(len(piece_texts) for _, piece_texts in parsed) == 512
    assert [text for _, piece_texts in parsed for text in piece_texts] == sorted(texts)


def test_rejects_zero_turns_per_part(spark):
    with pytest.raises(ValueError, match="at least one turn"):
        format_conversations(create_turns_df(spark, []), turns_per_part=0)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_turns_df(spark, [])).collect() == []


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn="<<turn>>")
