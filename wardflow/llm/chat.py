"""Format conversations for training, treating the chat template as a black box.

Templates are only called, never inspected. Each prefix of a conversation is rendered and compared with the previous
one to find the span of every turn and to detect whether the template rewrites its earlier output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    isnull,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.llm.batches import (
    SLICE_ITEMS,
    map_batches,
    get_offsets,
    spans,
    whole_text,
)
from wardflow.operators.joins import lookup_join
from wardflow.operators.ordering import add_global_row_number
from wardflow.session import materialize_as_table

FORMATTED_SCHEMA = """
    conv_id long, part long, parts long, text string, rewrites_history boolean,
    spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>
"""

# Placeholder used to locate a turn's text in the rendered output. Unicode reserves this code point for internal use.
_PROBE_CHAR = "\ufdd0"


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A function that renders turns as text, and the control strings it reserves."""

    render: Callable[[Sequence[Turn]], str]
    control_strings: tuple[str, ...]

    @cached_property
    def _dangerous(self) -> re.Pattern:
        reserved = ("&#", _PROBE_CHAR, *self.control_strings)
        return re.compile(
            "|".join(
                f"{re.escape(string[0])}(?={re.escape(string[1:])})"
                for string in reserved
            )
        )

    def escape(self, text: str) -> str:
        """Replace the first character of each control string with a numeric character reference, e.g. ``&#60;/s>``."""
        return self._dangerous.sub(lambda match: f"&#{ord(match[0])};", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub("&#([0-9]+);", lambda match: chr(int(match[1])), text)


_INSTRUCT_DELIMITERS = {"user": ("[INST]", "[/INST]"), "assistant": ("[REPLY]", "</s>")}
_INSTRUCT_TURN_PATTERN = re.compile(
    r"(\[INST\]|\[REPLY\]|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:\[/INST\]|</s>)", re.DOTALL
)


def _render_instruct(turns: Sequence[Turn]) -> str:
    parts = []
    for role, text in turns:
        opening, closing = _INSTRUCT_DELIMITERS.get(role) or (
            f"[ROLE]{role}[/ROLE]",
            "</s>",
        )
        parts += opening, text, closing
    return "".join(parts)


INSTRUCT = ChatTemplate(
    _render_instruct,
    ("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[/ROLE]"),
)


def parse_instruct(formatted_text: str) -> list[Turn]:
    """Parse text formatted with ``INSTRUCT`` back into its original turns."""
    role_by_delimiter = {
        opening: role for role, (opening, _) in _INSTRUCT_DELIMITERS.items()
    }
    return [
        Turn(
            role_by_delimiter.get(opening) or INSTRUCT.unescape(role),
            INSTRUCT.unescape(text),
        )
        for opening, role, text in _INSTRUCT_TURN_PATTERN.findall(formatted_text)
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); see ``FORMATTED_SCHEMA``.

    Span offsets are in code points. ``start`` and ``end`` cover a turn including its delimiters; ``text_start`` and
    ``text_end`` cover only its escaped text. The loss mask covers the text of turns whose role is in ``loss_roles``.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A null role is treated
    as an empty string, and rows with a null ``conv_id`` form one conversation. Rendering every prefix is quadratic, so
    conversations are split into rows of at most ``max_turns`` turns, with ``part`` as the 0-based index of the row
    and ``parts`` as the total.
    """
    schema = StructType.fromDDL(FORMATTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_row(row: dict) -> dict:
        row_turns = [Turn(turn["role"], turn["text"]) for turn in row["turns"]]
        return row | format_turns(row_turns, template, loss_roles)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_offsets = get_offsets(batch["turns"].flatten().field("text"))[
                get_offsets(batch["turns"])
            ]
            for start, stop in spans(text_offsets, SLICE_ITEMS):
                yield pa.RecordBatch.from_pylist(
                    list(map(format_row, batch[start:stop].to_pylist())), arrow_schema
                )

    df = turns.select(
        col("conv_id").cast("long"),
        "turn",
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("unnumbered"), "turn", "role", "text"))
    )
    parts_df = (
        _with_part_number(df, max_turns)
        .groupBy("conv_id", "part", "parts")
        .agg(sorted_turns.alias("turns"))
    )
    return map_batches(parts_df, format_batches, schema)


def _with_part_number(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``parts``. Only conversations over ``max_turns`` incur the distributed sort for row numbers."""
    part_counts = df.groupBy("conv_id").agg(ceil(count("*") / max_turns).alias("parts"))
    long_convs = materialize_as_table(part_counts.where("parts > 1"))
    short_df = lookup_join(df, long_convs, ["conv_id"], "left_anti").selectExpr(
        "*", "0L AS part", "1L AS parts"
    )
    if long_convs.isEmpty():
        return short_df
    long_df = materialize_as_table(lookup_join(df, long_convs, ["conv_id"], "inner"))
    long_df = add_global_row_number(
        long_df, ["conv_id", "turn", "role", "text"], "number", copies=True
    )
    long_df = lookup_join(
        long_df,
        long_df.groupBy("conv_id").agg(F.min("number").alias("first")),
        ["conv_id"],
    )
    return short_df.unionByName(
        long_df.selectExpr(
            *df.columns, f"(number - first) div {max_turns} AS part", "parts"
        )
    )


def format_turns(
    turns: Sequence[Turn], template: ChatTemplate, loss_roles: Collection[str]
) -> dict:
    """Render one conversation and return its ``text``, ``spans`` and ``rewrites_history``.

    If the template rewrites history, offsets from earlier renders are invalid. Each turn's text is then located in
    the final output, and the turn's span runs from the end of the previous text to the end of its own.
    """
    escaped = [
        Turn(template.escape(role), template.escape(text)) for role, text in turns
    ]
    output = ""
    rewrites_history = False
    turn_ends = []
    text_spans = []
    for i in range(len(turns)):
        prev_output = output
        output = template.render(escaped[: i + 1])
        rewrites_history = rewrites_history or not output.startswith(prev_output)
        turn_ends.append(len(output))
        text_spans.append(
            _find_turn_span(template, escaped[: i + 1], i, output)
            or (len(output), len(output))
        )

    if rewrites_history:
        text_spans, last_end = [], 0
        for i in range(len(turns)):
            text_spans.append(
                _find_turn_span(template, escaped, i, output) or (last_end, last_end)
            )
            turn_ends[i] = last_end = max(last_end, text_spans[-1][1])
        turn_ends[-1] = len(output)

    turn_offsets = zip(turns, [0, *turn_ends], turn_ends, text_spans)
    turn_spans = [
        (turn.role, start, end, *span, turn.role in loss_roles)
        for turn, start, end, span in turn_offsets
    ]
    return {"text": output, "spans": turn_spans, "rewrites_history": rewrites_history}


def _find_turn_span(
    template: ChatTemplate, turns: list[Turn], index: int, output: str
) -> tuple[int, int] | None:
    """Return the span of the text of ``turns[index]`` in the rendered ``output``, or None if the template omits it."""
    probe_output = template.render(
        [*turns[:index], Turn(turns[index].role, _PROBE_CHAR), *turns[index + 1 :]]
    )
    prefix, found, suffix = probe_output.partition(_PROBE_CHAR)
    if not found:
        return None
    if not output.startswith(prefix):
        prefix = commonprefix([prefix, output])
    if not output.endswith(suffix):
        suffix = commonprefix([suffix[::-1], output[::-1]])
    return len(prefix), max(len(prefix), len(output) - len(suffix))
