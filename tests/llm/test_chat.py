"""Tests for chat template formatting. All conversations are synthetic."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import with_conflicting_columns
from tests.tables import create_df
from wardflow.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    Turn,
    format_conversations,
    format_turns,
    parse_instruct,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

adversarial_text_strategy = st.lists(
    st.sampled_from(
        [*INSTRUCT.control_strings, *"[]<>/&#;6s \n\ufdd0", "&#38;", "INST"]
    )
).map("".join)


def extract_span_texts(formatted, start_field="text_start", end_field="text_end"):
    fields = ("role", "start", "end", "text_start", "text_end", "loss")
    return [
        formatted["text"][
            span[fields.index(start_field)] : span[fields.index(end_field)]
        ]
        for span in formatted["spans"]
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    turns=st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant"]) | adversarial_text_strategy,
            adversarial_text_strategy,
        ),
        min_size=1,
        max_size=5,
    )
)
def test_escaping_prevents_control_string_injection(turns):
    formatted = format_turns(turns, INSTRUCT, ["assistant"])
    assert parse_instruct(formatted["text"]) == turns
    assert [
        parse_instruct(turn) for turn in extract_span_texts(formatted, "start", "end")
    ] == [[turn] for turn in turns]
    assert [INSTRUCT.unescape(text) for text in extract_span_texts(formatted)] == [
        turn.text for turn in turns
    ]
    assert not any(
        control_string in text
        for text in extract_span_texts(formatted)
        for control_string in INSTRUCT.control_strings
    )
    assert not formatted["rewrites_history"]


def test_spans_handle_preamble_and_trimmed_text_matching_template_literals():
    template = ChatTemplate(
        lambda turns: "LOG\n"
        + "".join(f"{role}: {text.strip()}\n" for role, text in turns),
        (),
    )
    formatted = format_turns(
        [Turn("user", " user "), Turn("assistant", "a")], template, ["assistant"]
    )
    assert formatted["spans"] == [
        ("user", 0, 15, 10, 14, False),
        ("assistant", 15, 28, 26, 27, True),
    ]


def test_detects_history_rewrite_and_locates_spans_when_template_strips_reasoning():
    def render(turns):
        visible_texts = [text.rpartition("|")[2] for _, text in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(
            f"<{turn.role}>{text}" for turn, text in zip(turns, visible_texts)
        )

    turns = [
        Turn("user", "one?"),
        Turn("assistant", "hmm|1"),
        Turn("user", "two?"),
        Turn("assistant", "well|2"),
    ]
    formatted = format_turns(turns, ChatTemplate(render, ("<",)), ["assistant"])
    assert formatted["rewrites_history"]
    assert extract_span_texts(formatted) == ["one?", "1", "two?", "well|2"]
    assert "".join(extract_span_texts(formatted, "start", "end")) == formatted["text"]


def test_turn_dropped_by_template_has_empty_span():
    truncating_template = ChatTemplate(
        lambda turns: "".join(f"({text})" for _, text in turns[-2:]), ("(", ")")
    )
    formatted = format_turns(
        [Turn("user", text) for text in "abc"], truncating_template, []
    )
    assert (formatted["rewrites_history"], extract_span_texts(formatted)) == (
        True,
        ["", "b", "c"],
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "\N{HOSPITAL}" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, None, None),
        (1, 5, "user", "b"),
        (1, 0, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [*rows, (None, 0, "tool", "x")])
    )
    formatted = {row.conv_id: row for row in format_conversations(turns_df).collect()}
    assert parse_instruct(formatted[1].text) == [
        ("assistant", long_text),
        ("", ""),
        *[("user", "b")] * 2,
        ("user", "last"),
    ]
    assert [
        formatted[1].text[span.text_start : span.text_end]
        for span in formatted[1].spans
        if span.loss
    ] == [long_text]
    assert parse_instruct(formatted[None].text) == [("tool", "x")]


def test_splits_conversations_exceeding_max_turns(spark):
    rows = [
        (conv_id, turn * 1000, "user", str(turn))
        for conv_id, num_turns in ((1, 25), (2, 10), (None, 11))
        for turn in range(num_turns)
    ]
    parts = (
        format_conversations(create_df(spark, SCHEMA, rows[::-1]), max_turns=10)
        .orderBy("conv_id", "part")
        .collect()
    )
    expected_sizes = [
        (None, 0, 10),
        (None, 1, 1),
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
        (2, 0, 10),
    ]
    assert [
        (part.conv_id, part.part, len(part.spans)) for part in parts
    ] == expected_sizes
    assert [part.parts for part in parts] == [2, 2, 3, 3, 3, 1]
    assert parse_instruct("".join(part.text for part in parts[2:5])) == [
        ("user", str(turn)) for turn in range(25)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(create_df(spark, SCHEMA, [])).isEmpty()
