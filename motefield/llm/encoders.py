"""A common interface to pretrained tokenizers that returns token ids and character offsets.

The tokenizer file is read on the driver, serialized with each task, and parsed lazily on first use.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from motefield.shipping import runs_on_executors

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# Standard pre-tokenization pattern for byte-level BPE.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokens(NamedTuple):
    """Token ids and their half-open character spans. A token containing part of a character spans that whole character."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Encoder(Protocol):
    """A tokenizer with marker strings registered as additional special tokens."""

    def special_tokens(self) -> set[str]:
        """Return the strings that are encoded as special tokens wherever they occur."""

    def encode(self, text: str) -> Tokens:
        """Tokenize the text without truncation, padding or inserted tokens."""


def load_encoder(path: str | None, markers: Sequence[str]) -> Encoder:
    """Load a ``.tiktoken`` rank file or a ``tokenizers`` file, or by default ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoder_cls = RankEncoder if tokenizer_path.suffix == ".tiktoken" else JsonEncoder
    return encoder_cls(tokenizer_path.read_text(encoding="utf-8"), tuple(markers))


@runs_on_executors
@dataclass(frozen=True)
class JsonEncoder:
    """Encoder backed by a Hugging Face ``tokenizers`` JSON definition."""

    definition: str
    markers: tuple[str, ...]

    def special_tokens(self) -> set[str]:
        """Return the special tokens defined in the file, plus the markers."""
        return {
            token.content
            for token in self._parse().get_added_tokens_decoder().values()
            if token.special
        }

    def encode(self, text: str) -> Tokens:
        """Tokenize the text, using the offsets reported by ``tokenizers``."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return Tokens(
            np.array(encoding.ids, np.int32),
            *np.array(encoding.offsets, np.int32).reshape(-1, 2).T,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._parse()

    def _parse(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.add_special_tokens(list(self.markers))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A post-processor could add tokens or trim whitespace from the offsets.
        tokenizer.post_processor = None
        return tokenizer


@dataclass(frozen=True)
class RankEncoder:
    """Byte-level BPE encoder backed by a ``tiktoken`` rank file, several times faster than the ``tokenizers`` equivalent.

    The first unused id is reserved for the end-of-text token and marker ids follow it, so both formats give the same ids.
    """

    definition: str
    markers: tuple[str, ...]
    split: str = BYTE_LEVEL_SPLIT_PATTERN

    def special_tokens(self) -> set[str]:
        """Return the markers; rank files do not define special tokens."""
        return set(self.markers)

    def encode(self, text: str) -> Tokens:
        """Tokenize the text. Tokens concatenate to its UTF-8 bytes, so offsets follow from their cumulative lengths."""
        ids = self._ids(text)
        byte_lengths = self._token_bytes.take(ids)
        byte_ends = np.cumsum(byte_lengths, dtype=np.int32)
        is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        char_counts = np.cumsum(is_char_start, dtype=np.int32)
        return Tokens(
            ids,
            char_counts.take(byte_ends - byte_lengths) - 1,
            char_counts.take(byte_ends - 1),
        )

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._of_texts.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
        except ValueError:
            # tiktoken's regex overflows its stack on a run of about a million characters of the same class.
            return np.array(self._ids_piece_by_piece(text), np.int32)

    def _ids_piece_by_piece(self, text: str) -> list[int]:
        ids = []
        for segment in (
            regex.split(r"(\L<markers>)", text, markers=self.markers)
            if self.markers
            else [text]
        ):
            for piece in (
                [segment]
                if segment in self.markers
                else regex.findall(self.split, segment)
            ):
                ids += self._of_pieces.encode(piece, allowed_special="all")
        return ids

    @cached_property
    def _vocabulary(self) -> tuple[dict[bytes, int], dict[str, int]]:
        lines = map(str.split, self.definition.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return ranks, {
            marker: token_id
            for token_id, marker in enumerate(self.markers, max(ranks.values()) + 2)
        }

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        ranks, special = self._vocabulary
        sizes = np.zeros(self._of_texts.n_vocab, np.int32)
        sizes[[*ranks.values(), *special.values()]] = [
            len(token) for token in (*ranks, *map(str.encode, special))
        ]
        return sizes

    @cached_property
    def _of_texts(self) -> tiktoken.Encoding:
        return self._splitting_by(self.split)

    @cached_property
    def _of_pieces(self) -> tiktoken.Encoding:
        return self._splitting_by("(?s).+")

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        ranks, special = self._vocabulary
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special
        )
