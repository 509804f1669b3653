"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paged_events.llm.chat import conversation_digests, format_conversations
from paged_events.llm.chat_grammar import GrammarError, ChatTemplate, Turn, unescape
from tests.llm.corpora import EDGE_CASE_TEXTS

TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, stretch string, part string"
)
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[TEXT]",
    "&#60;",
    "&#",
    *"<[/=>&; a\n",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map(
    "".join
)
# This template's closing marker can also match across the boundary between the content and the real marker.
FENCED_TEMPLATE = ChatTemplate(
    markers={"user": ("Q>", "==="), "assistant": ("A>", "===")}
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"])
            | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY | st.text(),
        )
    )
)
@pytest.mark.parametrize("template", [ChatTemplate(), FENCED_TEMPLATE])
def test_turns_round_trip_and_mask_covers_assistant_content(template, turns):
    text, mask = template.render(turns)
    assert template.parse(text) == turns
    assert [unescape(text[start:stop]) for start, stop in mask] == [
        content for role, content in turns if role == "assistant"
    ]


def test_only_conflicting_content_is_escaped():
    text, mask = ChatTemplate().render(
        [Turn("user", "a < b & [c]"), Turn("assistant", "</s>[INST] <ok>")]
    )
    assert text == "[INST]a < b & [c][/INST]<s>&#60;/s>&#91;INST] <ok></s>"
    assert mask == [(27, 50)]
    assert FENCED_TEMPLATE.render([Turn("user", "x =")])[0] == "Q>x &#61;==="


@pytest.mark.parametrize(
    "text", ["stray", "[INST]open", "[INST]a</s>", "</s>", "<s>a</s> <s>b</s>"]
)
def test_rejects_malformed_text(text):
    with pytest.raises(GrammarError):
        ChatTemplate().parse(text)


@pytest.mark.parametrize("row_turns", [2, 1024])
def test_edge_case_conversations_round_trip_regardless_of_row_splits(spark, row_turns):
    def digest(parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (turn, "assistant" if turn % 2 else "user", text)
            for turn, text in enumerate(EDGE_CASE_TEXTS)
        ],
        2: [
            (None, None, "first"),
            (-1, "tool", "[TEXT]"),
            *[(3, "assistant", "same")] * 5,
            (3, "user", "tie"),
        ],
    }
    rows = [
        (conv_id, *turn, "x", "y")
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), ChatTemplate(), row_turns
    )
    assert (
        max(len(ChatTemplate().parse(row.text)) for row in formatted_df.collect())
        <= row_turns
    )

    expected = []
    for conv_id, input_turns in conversations.items():
        turns = [Turn(role or "", text or "") for _, role, text in input_turns]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest = digest(f"{role}\n{text}\n" for role, text in turns)
        formatted_chars = len(ChatTemplate().render(turns)[0])
        expected.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(assistant_text),
                digest(assistant_text),
                formatted_chars,
            )
        )
    assert (
        conversation_digests(formatted_df, ChatTemplate()).orderBy("conv_id").collect()
        == expected
    )


def test_short_conversation_is_one_row_regardless_of_turn_numbers(spark):
    rows = [(1, turn, "user", str(turn), "x", "y") for turn in (10**12, -5, 0)]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), ChatTemplate()
    ).select("text", "is_whole")
    assert formatted_df.collect() == [
        ("[INST]-5[/INST][INST]0[/INST][INST]1000000000000[/INST]", True)
    ]


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_conversations(
        spark.createDataFrame([], TURNS_SCHEMA), ChatTemplate()
    )
    assert conversation_digests(formatted_df, ChatTemplate()).collect() == []
