"""Format conversations for training and parse them back, using only native Spark expressions.

Consecutive turns with the same role share a header. With the default template, two user turns and
an assistant reply become::

    <|turn|>user<|text|>Hi<|text|>Anyone?<|end|><|turn|>assistant<|text|>Hello<|end|>
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitide.llm.scratch import store
from epitide.operators.relational import with_columns_no_pushdown

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format, and the control strings to escape to prevent injection.

    A control string in a text is escaped by inserting a backslash after its first character. If
    it already has backslashes there, one more is added, so escaping is lossless. All other text
    is unchanged.

    Attributes:
        reserved: Additional control strings to escape, such as tokenizer special tokens.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        *("<s>", "</s>", "[INST]", "[/INST]"),
        *("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    )

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            if len(control) < 2 or control[0] == "\\" or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} could overlap another control string or an escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that are escaped inside texts."""
        return (self.turn, self.text, self.end, *self.reserved)

    def _escape_pattern(self, strip_pattern: str) -> str:
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        suffix_pattern = "|".join(
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"([{first_chars}])(?={suffix_pattern}){strip_pattern}"

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return F.regexp_replace(text, self._escape_pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._escape_pattern(r"\\"), "$1")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each holding the texts of consecutive same-role turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        extended_message = last_message.withField(
            "texts", F.array_append(last_message["texts"], turn["text"])
        )
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        earlier_messages = F.slice(
            messages, 1, F.greatest(F.size(messages) - 1, F.lit(0))
        )
        merged = F.when(
            last_message["role"] == turn["role"],
            F.array_append(earlier_messages, extended_message),
        )
        return merged.otherwise(F.array_append(messages, new_message))

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _render_messages(
    messages: Column,
    template: ChatTemplate,
    is_continuation: Column,
    continues_next: Column,
) -> Column:
    """Render messages as text, omitting the header or end marker where a message spans rows."""

    def render_message(message: Column, index: Column) -> Column:
        header = F.concat(F.lit(template.turn), message["role"])
        header = F.when(is_continuation & (index == 0), "").otherwise(header)
        end = F.when(continues_next & (index == F.size(messages) - 1), "").otherwise(
            template.end
        )
        return F.concat(F.concat_ws(template.text, header, message["texts"]), end)

    return F.array_join(F.transform(messages, render_message), "")


def _compute_loss_spans(
    messages: Column, template: ChatTemplate, loss_role: str, is_continuation: Column
) -> Column:
    """Compute the spans of the ``loss_role`` texts in the rendered output by summing lengths."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def accumulate_message(state: Column, message: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            start = acc["position"] + len(template.text)
            end = start + F.length(text)
            new_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            return make_state(
                end,
                F.when(message["role"] == loss_role, new_spans).otherwise(acc["spans"]),
            )

        header_end = state["position"] + len(template.turn) + F.length(message["role"])
        return F.aggregate(
            message["texts"],
            make_state(header_end, state["spans"]),
            accumulate_text,
            lambda acc: make_state(acc["position"] + len(template.end), acc["spans"]),
        )

    first_header_length = len(template.turn) + F.length(messages[0]["role"])
    initial_state = make_state(
        F.when(is_continuation, -first_header_length).otherwise(0),
        F.array().cast(_SPANS_TYPE),
    )
    return F.aggregate(
        messages, initial_state, accumulate_message, lambda acc: acc["spans"]
    )


def _get_adjacent_roles(turns: DataFrame) -> DataFrame:
    """Return the ``role`` of the turn just before (``side`` -1) and just after (1) each part."""
    turn_role = F.struct("turn", "role")
    boundary_roles_df = turns.groupBy("conv_id", "part").agg(
        F.min(turn_role)["role"].alias("first"), F.max(turn_role)["role"].alias("last")
    )
    conv_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("part"))
    prev_role = F.lag("last").over(conv_window)
    next_role = F.lead("first").over(conv_window)
    return (
        boundary_roles_df.withColumn(
            "roles", F.create_map(F.lit(-1), prev_role, F.lit(1), next_role)
        )
        .select("conv_id", "part", F.explode("roles").alias("side", "role"))
        .filter(F.isnotnull("role"))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 512,
) -> DataFrame:
    """Return the ``formatted`` text and ``loss_spans`` per ``conv_id``, ``part`` and ``piece``.

    The spans cover every ``loss_role`` text and exclude markers. Offsets are in code points from
    the start of the row's text, and ends are exclusive.

    Consecutive turns with the same role form a message with one header and one end marker, even
    if it spans several rows. ``continued_role`` holds the role when a row starts mid-message, and
    is null otherwise. The roles at part boundaries are computed and materialized first, in a pass
    that does not read the text column.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other input columns are ignored.

    Args:
        turns: DataFrame with columns ``conv_id``, ``turn`` (an integer), ``role`` and ``text``.
        turns_per_part: Number of turn numbers per part. Splitting into parts spreads very long
            conversations across tasks. Turns with a null ``turn`` go in a final, null part. If
            ties give a part more rows than this, it is sorted (spilling to disk as needed) and
            split into pieces, so no output row exceeds this many turns. Concatenating the rows in
            part and piece order gives the same text for any value of this parameter.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn")

    def bucket_index(number: Column) -> Column:
        return F.call_function("div", number.cast("long"), F.lit(turns_per_part))

    content_columns = ("role", "text")
    filled_columns = (
        F.coalesce(turns[name], F.lit("")).alias(name) for name in content_columns
    )
    bucketed_df = turns.select(
        "conv_id", bucket_index(turns["turn"]).alias("part"), "turn", *filled_columns
    )
    adjacent_roles_df = store(_get_adjacent_roles(bucketed_df))
    combined_df = bucketed_df.withColumn("side", F.lit(0)).unionByName(
        adjacent_roles_df, allowMissingColumns=True
    )

    is_input_turn = F.col("side") == 0
    role = F.col("role")
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "side", "turn", *content_columns
    )
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    indexed_df = combined_df.select(
        "*",
        (F.count_if(is_input_turn).over(running_window) - 1).alias("place"),
        F.when(F.lag(role).over(part_window) == role, role).alias("continued_role"),
        F.lead(role).over(part_window).eqNullSafe(role).alias("goes_on"),
    )
    grouped_df = (
        indexed_df.filter(is_input_turn)
        .groupBy("conv_id", "part", bucket_index(F.col("place")).alias("piece"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", *content_columns))).alias(
                "turns"
            ),
            F.min_by("continued_role", "place").alias("continued_role"),
            F.max_by("goes_on", "place").alias("goes_on"),
        )
    )
    escaped_turns = F.transform(
        "turns",
        lambda turn: F.struct(
            *(template.escape(turn[name]).alias(name) for name in content_columns)
        ),
    )
    messages = F.col("turns")
    is_continuation = F.isnotnull("continued_role")
    return with_columns_no_pushdown(
        grouped_df, turns=_merge_consecutive_turns(escaped_turns)
    ).select(
        "conv_id",
        "part",
        "piece",
        _render_messages(messages, template, is_continuation, F.col("goes_on")).alias(
            "formatted"
        ),
        _compute_loss_spans(messages, template, loss_role, is_continuation).alias(
            "loss_spans"
        ),
        "continued_role",
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    continued_role: Column | None = None,
) -> Column:
    """Parse formatted text back into an ordered array of ``role`` and ``text`` structs.

    Args:
        continued_role: The role of any turns before the first header. Required for a single row
            of :func:`format_conversations` output, but not for a complete conversation.
    """
    if continued_role is not None:
        formatted = F.concat(
            F.coalesce(template.escape(continued_role), F.lit("")), formatted
        )

    def split_fields(message: Column) -> Column:
        return F.split(
            F.substring_index(message, template.turn, -1), re.escape(template.text)
        )

    def fields_to_turns(fields: Column) -> Column:
        role = template.unescape(fields[0]).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda x: F.struct(role, template.unescape(x).alias("text"))
        )

    messages = F.transform(F.split(formatted, re.escape(template.end)), split_fields)
    return F.flatten(F.transform(messages, fields_to_turns))


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape the text covered by the loss spans and concatenate it without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(spans, extract_span), "")
