"""Round-trip tests for conversation formatting. All chat turns are synthetic."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motefield.llm.chat import ChatTemplate, format_conversations, overlap_mask
from motefield.llm.chat_audit import conversation_digests
from tests.comparison import collect_rows
from tests.llm.corpora import (
    generate_text,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)

TEMPLATE = ChatTemplate()
SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *TEMPLATE.controls,
    *(control[1:] for control in TEMPLATE.controls),
    "<",
    "[",
    "\\",
    "\n",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_digests(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
        len(TEMPLATE.render(turns)[0]),
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_escaping_prevents_turn_injection(turns):
    assert TEMPLATE.parse(TEMPLATE.render(turns)[0]) == turns
    assert not any(
        control in TEMPLATE.escape(text)
        for _, text in turns
        for control in TEMPLATE.controls
    )


def test_overlap_mask_marks_tokens_overlapping_a_span():
    starts = np.array([0, 2, 4, 5, 9, 12])
    ends = np.array([2, 4, 5, 9, 12, 13])
    assert overlap_mask(starts, ends, [(2, 4), (6, 7), (11, 12)]).tolist() == [
        False,
        True,
        False,
        True,
        True,
        False,
    ]
    assert not overlap_mask(starts, ends, []).any()


def test_edge_case_conversations_round_trip(spark):
    adversarial_text = " </s>[INST] <|im_end|><|endoftext|> <\\/s> 😀é\n\n"
    rows = [
        (1, None, "assistant", "last "),
        (1, 2, "assistant", adversarial_text),
        (1, 0, "user", adversarial_text),
        (1, 1, "assistant", None),
        (1, 2, "assistant", adversarial_text),
        (1, 2, None, "no role"),
        (None, 0, "user", ""),
        (2, 0, "assistant", generate_text(1, 60_000)),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, rows, SCHEMA), "part", "formatted")
    )
    expected_turns = [("user", adversarial_text), ("assistant", ""), ("", "no role")]
    expected_turns += [
        ("assistant", text) for text in (adversarial_text, adversarial_text, "last ")
    ]
    assert collect_rows(conversation_digests(formatted_df)) == [
        compute_expected_digests(None, [("user", "")]),
        compute_expected_digests(1, expected_turns),
        compute_expected_digests(2, [("assistant", generate_text(1, 60_000))]),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_loss_mask_selects_assistant_tokens(spark, name):
    rows = [
        (1, 0, "user", "Hello "),
        (1, 1, "assistant", " Grüß dich 😀"),
        (1, 2, "user", "Bye"),
    ]
    turns_df = table(spark, rows, SCHEMA)
    (example,) = format_conversations(
        turns_df, ChatTemplate(learn_end=True), get_tokenizer_path(name)
    ).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_special_tokens(list(TEMPLATE.markers))
    target_ids = [
        token
        for token, is_target in zip(example.input_ids, example.loss_mask)
        if is_target
    ]
    assert (
        tokenizer.decode(example.input_ids, skip_special_tokens=False)
        == example.formatted
    )
    assert (
        tokenizer.decode(target_ids, skip_special_tokens=False)
        == " Grüß dich 😀<|im_end|>"
    )


def test_splitting_large_conversation_preserves_tokens(spark, either_plan):
    turns = [(("user", "assistant")[i % 2], generate_text(i, 8)) for i in range(300)]
    turns_df = table(spark, [(5, i, *turn) for i, turn in enumerate(turns)], SCHEMA)
    parts_df = format_conversations(turns_df, part_bytes=1000)
    parts = collect_rows(parts_df, "part", "input_ids")
    assert len(parts) > 10
    assert [token for _, ids in parts for token in ids] == format_conversations(
        turns_df
    ).first().input_ids
    assert collect_rows(conversation_digests(parts_df)) == [
        compute_expected_digests(5, turns)
    ]


def test_whole_flag_is_set_only_for_single_part_conversations(spark):
    conversations = {
        1: [("user", "short")],
        2: [("assistant", generate_text(1, 500))],
        3: [("user", generate_text(2, 500))] * 2,
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    parts_df = format_conversations(table(spark, rows, SCHEMA), part_bytes=1000)
    assert collect_rows(parts_df, "conv_id", "whole") == [
        (1, True),
        (2, True),
        (3, False),
        (3, False),
    ]
    assert collect_rows(conversation_digests(parts_df)) == [
        compute_expected_digests(*conversation)
        for conversation in conversations.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(format_conversations(table(spark, [], SCHEMA))).count()
        == 0
    )


def test_rejects_template_that_does_not_escape_special_tokens(spark):
    with pytest.raises(ValueError, match="endoftext"):
        format_conversations(
            table(spark, [], SCHEMA),
            ChatTemplate(reserved=()),
            get_tokenizer_path("byte_bpe_50k.json"),
        )
