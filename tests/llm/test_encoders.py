"""Tests that the tiktoken and JSON formats of a vocabulary produce the same tokens and offsets."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motefield.llm.encoders import load_encoder
from tests.llm.corpora import get_tokenizer_path

SPECIAL_TOKENS = ("<|open|>", "<|schließen|>")
FRAGMENTS = [
    *SPECIAL_TOKENS,
    "<|",
    "the",
    "Größe",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\0",
    "42",
    "?!",
    "😀",
    "日本",
]


@pytest.fixture(scope="module")
def encoders():
    return [
        load_encoder(get_tokenizer_path(f"byte_bpe_50k.{extension}"), SPECIAL_TOKENS)
        for extension in ("tiktoken", "json")
    ]


def assert_same_tokens(encoders, text):
    np.testing.assert_array_equal(
        *(encoder.encode(text) for encoder in encoders), strict=True
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_offsets_from_token_lengths_match_tokenizer_offsets(encoders, text):
    assert_same_tokens(encoders, text)


@pytest.mark.parametrize("character", [" ", "a"])
def test_encoders_match_on_over_a_million_repeated_characters(encoders, character):
    assert_same_tokens(
        encoders,
        f"é {SPECIAL_TOKENS[0]}it's{character * 1_100_000}x  {SPECIAL_TOKENS[1]}",
    )


def test_partial_character_token_offsets_span_the_full_character(encoders):
    _, starts, ends = encoders[0].encode("a😀")
    assert list(zip(starts, ends)) == [(0, 1), (1, 2), (1, 2)]
